-- uses: clean_orders
WITH numbers AS (
    UNPIVOT (
        SELECT price, discount_percent, quantity_sold::DOUBLE AS quantity_sold, total_revenue,
            rating
        FROM clean_orders
    ) ON COLUMNS(*) INTO NAME column_name VALUE x
), summaries AS (
    SELECT column_name, count(x) AS n, sum(x::DECIMAL(38, 6))::DOUBLE / count(x) AS mean,
        stddev_samp(x) AS std, list_sort(list(x::DECIMAL(38, 6))) AS sorted
    FROM (VALUES ('price'), ('discount_percent'), ('quantity_sold'), ('total_revenue'), ('rating'))
        AS described (column_name)
    LEFT JOIN numbers USING (column_name)
    GROUP BY ALL
), interpolated AS (
    SELECT *, list_transform(range(5), lambda k: (
        sorted[(n - 1) * k // 4 + 1] * (4 - (n - 1) * k % 4) * 0.25
        + sorted[((n - 1) * k + 3) // 4 + 1] * ((n - 1) * k % 4) * 0.25
    )::DOUBLE) AS quartiles
    FROM summaries
)
SELECT column_name, n,
    round_even(mean * 100, 0) / 100 AS mean,
    round_even(std * 100, 0) / 100 AS std,
    round_even(quartiles[1] * 100, 0) / 100 AS min_value,
    round_even(quartiles[2] * 100, 0) / 100 AS p25,
    round_even(quartiles[3] * 100, 0) / 100 AS p50,
    round_even(quartiles[4] * 100, 0) / 100 AS p75,
    round_even(quartiles[5] * 100, 0) / 100 AS max_value
FROM interpolated
