-- uses: transform_processed_orders
WITH quarters AS (
    SELECT year, quarter, sum(total_revenue::DECIMAL(38, 6))::DOUBLE AS revenue
    FROM transform_processed_orders
    GROUP BY ALL
)
SELECT this.*,
    this.revenue / (sum(this.revenue::DECIMAL(38, 6)) OVER (PARTITION BY this.year))::DOUBLE * 100
        AS share_of_year_pct,
    prior.revenue AS prior_year_revenue,
    (this.revenue - prior.revenue) / prior.revenue * 100 AS yoy_pct
FROM quarters AS this
LEFT JOIN quarters AS prior ON prior.year = this.year - 1 AND prior.quarter = this.quarter
