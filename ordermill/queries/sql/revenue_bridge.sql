-- uses: transform_processed_orders
WITH yearly AS (
    SELECT product_id, product_category, year, sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS paid,
        sum(quantity_sold) AS units, fsum(price * quantity_sold) / units AS unit_price,
        paid / units / unit_price AS paid_share
    FROM transform_processed_orders
    GROUP BY product_id, product_category, year
)
SELECT coalesce(this.product_category, prior.product_category) AS product_category,
    coalesce(this.year, prior.year + 1) AS year,
    coalesce(sum(prior.paid::DECIMAL(38, 6)), 0)::DOUBLE AS prior_revenue,
    coalesce(fsum((this.units - prior.units) * prior.unit_price * prior.paid_share), 0)
        AS volume_effect,
    coalesce(fsum(this.units * (this.unit_price - prior.unit_price) * prior.paid_share), 0)
        AS price_effect,
    coalesce(fsum(this.units * this.unit_price * (this.paid_share - prior.paid_share)), 0)
        AS discount_effect,
    sum(if(prior.year IS NULL, this.paid, 0)::DECIMAL(38, 6))::DOUBLE AS new_products,
    sum(if(this.year IS NULL, -prior.paid, 0)::DECIMAL(38, 6))::DOUBLE AS lost_products,
    coalesce(sum(this.paid::DECIMAL(38, 6)), 0)::DOUBLE AS revenue
FROM yearly AS this
FULL JOIN yearly AS prior
    ON prior.product_id IS NOT DISTINCT FROM this.product_id
    AND prior.product_category = this.product_category AND prior.year = this.year - 1
WHERE coalesce(this.year, prior.year + 1) IN (
    SELECT year FROM yearly INTERSECT SELECT year + 1 FROM yearly
)
GROUP BY 1, 2
