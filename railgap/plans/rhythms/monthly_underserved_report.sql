-- uses: stop_access
WITH candidates AS (
    SELECT use_ym, stops_no, total_living_pop, distance_km, sum(strict_total)::BIGINT AS daily_total_on
    FROM stop_access JOIN ridership_totals ON stops_id = stops_no
    WHERE valid_month AND distance_km >= 1
    GROUP BY ALL
), scored AS (
    SELECT use_ym, stops_no, daily_total_on,
           0.3e0 * percent_rank() OVER (PARTITION BY use_ym ORDER BY total_living_pop NULLS FIRST)
           + 0.4e0 * percent_rank() OVER (PARTITION BY use_ym ORDER BY daily_total_on NULLS FIRST)
           + 0.3e0 * percent_rank() OVER (PARTITION BY use_ym ORDER BY distance_km) AS robust_score
    FROM candidates
)
SELECT use_ym, place, stops_no, daily_total_on, robust_score,
       count(*) OVER (PARTITION BY stops_no)::INT AS months_listed
FROM (
    SELECT *, row_number() OVER (PARTITION BY use_ym ORDER BY robust_score DESC, stops_no)::INT AS place
    FROM scored
)
WHERE place <= 100
