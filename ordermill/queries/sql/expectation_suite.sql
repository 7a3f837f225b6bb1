-- uses: history_rows, transform_processed_orders
WITH layers AS (
    SELECT 'raw' AS layer, * FROM history_rows
    UNION ALL BY NAME
    SELECT 'processed' AS layer, * REPLACE (order_date::VARCHAR AS order_date)
    FROM transform_processed_orders
), verdicts AS (
    SELECT layer,
        row_number() OVER (PARTITION BY layer, order_id) = 1 AS unique_order_id,
        price > 0 AS positive_price,
        total_revenue > 0 AS positive_revenue,
        discount_percent BETWEEN 0 AND 100 AS discount_range,
        rating BETWEEN 0 AND 5 AS rating_range,
        NOT regexp_matches(product_category, '^[\t-\r\x1c-\x1f\x85\pZ]|[\t-\r\x1c-\x1f\x85\pZ]$')
            AS category_stripped,
        order_date || product_category || price || total_revenue || quantity_sold IS NOT NULL
            AS critical_not_null,
        customer_region IN (
            'North America', 'Asia', 'Europe', 'Middle East', 'South America', 'Africa', 'Oceania'
        ) AS known_region,
        quarter IN ('Q1', 'Q2', 'Q3', 'Q4') AS valid_quarter,
        revenue_per_unit > 0 AS positive_unit_revenue,
        abs(discount_amount - price * discount_percent / 100) < 0.01 AS discount_amount_formula,
        price_segment IS NOT NULL AS price_segment_not_null,
        year BETWEEN 2020 AND 2030 AS year_range
    FROM layers
), counts AS (
    SELECT wanted AS layer, count(layer) - count(nullif(COLUMNS(verdicts.* EXCLUDE (layer)), false))
    FROM (VALUES ('raw'), ('processed')) AS both_layers (wanted)
    LEFT JOIN verdicts ON wanted = layer
    GROUP BY wanted
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (layer)) INTO NAME rule VALUE violations)
WHERE layer = 'processed' OR rule NOT IN (
    'valid_quarter', 'positive_unit_revenue', 'discount_amount_formula', 'price_segment_not_null',
    'year_range'
)
