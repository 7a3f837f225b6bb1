-- uses: viewed_months
SELECT this.view_id, this.year, this.month, this.revenue,
    sum(other.revenue::DECIMAL(38, 6))::DOUBLE AS cumulative_revenue
FROM viewed_months AS this
JOIN viewed_months AS other
    ON other.view_id = this.view_id AND other.year <= this.year AND other.month <= this.month
WHERE this.in_years AND this.in_quarters
GROUP BY ALL
