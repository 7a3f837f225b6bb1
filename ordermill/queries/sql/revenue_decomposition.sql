-- uses: clean_orders
WITH nodes AS (
    SELECT (3 - bit_count(grouping(product_category, customer_region, product_id)))::INT AS depth,
        product_category, customer_region, product_id,
        sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue, count(*) AS order_count
    FROM clean_orders
    GROUP BY ROLLUP (product_category, customer_region, product_id)
    HAVING count(*) > 0
)
SELECT *,
    CASE WHEN depth > 0
        THEN revenue / (sum(revenue::DECIMAL(38, 6)) OVER siblings)::DOUBLE * 100
    END AS pct_of_parent
FROM nodes
WINDOW siblings AS (
    PARTITION BY depth, if(depth > 1, product_category, NULL), if(depth > 2, customer_region, NULL)
)
