-- uses: viewed_orders
WITH nodes AS (
    SELECT view_id,
        (3 - bit_count(grouping(product_category, customer_region, product_id)))::INT AS depth,
        product_category, customer_region, product_id,
        sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue, count(*) AS order_count
    FROM viewed_orders
    WHERE in_years AND in_quarters
    GROUP BY view_id, ROLLUP (product_category, customer_region, product_id)
)
SELECT *,
    CASE WHEN depth > 0
        THEN revenue / (sum(revenue::DECIMAL(38, 6)) OVER siblings)::DOUBLE * 100
    END AS pct_of_parent
FROM nodes
WINDOW siblings AS (
    PARTITION BY view_id, depth,
        if(depth > 1, product_category, NULL), if(depth > 2, customer_region, NULL)
)
