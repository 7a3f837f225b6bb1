-- uses: viewed_months
WITH periods AS (
    SELECT view_id, year, month, in_years, revenue FROM viewed_months WHERE in_quarters
    UNION ALL
    SELECT view_id, year, 0, in_years, sum(revenue::DECIMAL(38, 6))::DOUBLE
    FROM viewed_months WHERE in_quarters GROUP BY ALL
)
SELECT this.* EXCLUDE (in_years), prior.revenue AS prior_revenue,
    (this.revenue - prior.revenue) / prior.revenue * 100 AS yoy_pct
FROM periods AS this
LEFT JOIN periods AS prior
    ON prior.view_id = this.view_id AND prior.year = this.year - 1 AND prior.month = this.month
WHERE this.in_years
