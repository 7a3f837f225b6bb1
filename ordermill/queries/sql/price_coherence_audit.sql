-- uses: transform_processed_orders
WITH gaps AS (
    SELECT *,
        abs(round_even(price * (1 - discount_percent / 100) * 100, 0) / 100 - discounted_price)
            AS gap
    FROM transform_processed_orders
)
SELECT product_id, product_category,
    count(*) AS order_count,
    count(*) FILTER (NOT price_coherent) AS incoherent_orders,
    count(*) - count(discounted_price) AS missing_net_price,
    coalesce(sum((gap * quantity_sold)::DECIMAL(38, 6)) FILTER (NOT price_coherent), 0)::DOUBLE
        AS amount_at_stake
FROM gaps
WHERE product_id IS NOT NULL
GROUP BY ALL
HAVING incoherent_orders > 0
