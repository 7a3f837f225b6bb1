-- uses: stg_orders
SELECT *
FROM stg_orders
WHERE year = 2023 AND quarter IN ('Q3', 'Q4')
    AND product_category IN ('Gadgets', 'Apparel', 'Toys, Puzzles')
    AND customer_region IN ('Europe', 'Asia')
