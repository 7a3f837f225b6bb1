-- uses: eda_category_region_matrix
SELECT product_category,
    sum(if(customer_region = 'North America', revenue, 0)) AS "North America",
    sum(if(customer_region = 'Asia', revenue, 0)) AS "Asia",
    sum(if(customer_region = 'Europe', revenue, 0)) AS "Europe",
    sum(if(customer_region = 'Middle East', revenue, 0)) AS "Middle East",
    sum(if(customer_region = 'South America', revenue, 0)) AS "South America",
    sum(if(customer_region = 'Africa', revenue, 0)) AS "Africa",
    sum(if(customer_region = 'Oceania', revenue, 0)) AS "Oceania",
    sum(if(customer_region IN (
        'North America', 'Asia', 'Europe', 'Middle East', 'South America', 'Africa', 'Oceania'
    ), 0, revenue)::DECIMAL(38, 6))::DOUBLE AS "Other"
FROM eda_category_region_matrix
GROUP BY ALL
