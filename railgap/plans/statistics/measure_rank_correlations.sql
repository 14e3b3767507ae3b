-- uses: stop_access
WITH settings AS (
    FROM (VALUES ('all', 0), ('underserved', 1)) AS stop_sets(stop_set, min_km),
         (VALUES ('distance_demand'), ('population_demand'), ('distance_population')) AS pairs(measure_pair)
), ranks AS (
    SELECT stop_set, measure_pair,
           rank() OVER (PARTITION BY stop_set, measure_pair ORDER BY x)
           + (count(*) OVER (PARTITION BY stop_set, measure_pair, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY stop_set, measure_pair ORDER BY y)
           + (count(*) OVER (PARTITION BY stop_set, measure_pair, y) - 1) / 2 AS y_rank
    FROM (
        SELECT stop_set, measure_pair,
               if(measure_pair LIKE 'distance%', distance_km, total_living_pop) AS x,
               if(measure_pair LIKE '%demand', daily_total_on, total_living_pop) AS y
        FROM stop_access JOIN settings ON distance_km >= min_km
        WHERE total_living_pop IS NOT NULL AND daily_total_on IS NOT NULL
    )
)
SELECT stop_set, measure_pair, count(x_rank) AS stop_count,
       if(min(x_rank) < max(x_rank) AND min(y_rank) < max(y_rank), corr(x_rank, y_rank), NULL) AS spearman_rho
FROM settings LEFT JOIN ranks USING (stop_set, measure_pair)
GROUP BY stop_set, measure_pair
