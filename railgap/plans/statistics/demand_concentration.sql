-- uses: ridership_totals
WITH units(measure_name, code, amount) AS (
    SELECT 'demand', stops_id, sum(strict_total)::DOUBLE FROM ridership_totals GROUP BY ALL
    UNION ALL
    SELECT 'population', adstrd_code_se, sum(tot_lvpop_co)::DOUBLE FROM living_population GROUP BY ALL
)
SELECT measure_name, n AS unit_count,
       sum((2 * i - n - 1) * amount) / (n * sum(amount)) AS gini,
       sum(amount) FILTER (i > n - ceil(n / 100)) / sum(amount) AS top_1pct_share,
       sum(amount) FILTER (i > n - ceil(n / 10)) / sum(amount) AS top_10pct_share
FROM (
    SELECT *, row_number() OVER (PARTITION BY measure_name ORDER BY amount) AS i,
           count(*) OVER (PARTITION BY measure_name) AS n
    FROM units
    WHERE code IS NOT NULL AND amount > 0
)
GROUP BY measure_name, n
