-- uses: clean_orders
SELECT product_category, count(*) AS order_count,
    CASE WHEN count(DISTINCT rating) > 1 AND count(DISTINCT total_revenue) > 1
        THEN corr(rating, total_revenue) END AS correlation
FROM clean_orders
GROUP BY ALL
