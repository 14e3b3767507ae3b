-- uses: underserved_report
SELECT threshold_m,
       row_number() OVER (PARTITION BY threshold_m ORDER BY robust_score DESC, stops_no)::INT AS place,
       stops_no, candidate_count, robust_score,
       stops_no IN (SELECT stops_no FROM underserved_report) AS in_report
FROM (
    SELECT threshold_m, stops_no, count(*) OVER (PARTITION BY threshold_m) AS candidate_count,
           0.3e0 * percent_rank() OVER (PARTITION BY threshold_m ORDER BY total_living_pop NULLS FIRST)
           + 0.4e0 * percent_rank() OVER (PARTITION BY threshold_m ORDER BY daily_total_on NULLS FIRST)
           + 0.3e0 * percent_rank() OVER (PARTITION BY threshold_m ORDER BY distance_km) AS robust_score
    FROM stop_access
    JOIN (VALUES (500), (750), (1000), (1500), (2000)) AS thresholds(threshold_m)
      ON distance_km >= threshold_m / 1000
)
QUALIFY place <= 100
