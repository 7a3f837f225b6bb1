-- uses: viewed_months
WITH months AS (
    SELECT view_id, year, month, revenue FROM viewed_months WHERE in_years AND in_quarters
)
SELECT this.*, prior.revenue AS prior_revenue,
    (this.revenue - prior.revenue) / prior.revenue * 100 AS mom_pct
FROM months AS this
LEFT JOIN months AS prior
    ON prior.view_id = this.view_id AND prior.year = this.year AND prior.month = this.month - 1
