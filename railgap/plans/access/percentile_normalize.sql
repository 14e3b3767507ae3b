-- uses: stop_access
SELECT *,
       percent_rank() OVER (ORDER BY total_living_pop NULLS FIRST) AS p_norm,
       percent_rank() OVER (ORDER BY daily_total_on NULLS FIRST) AS b_norm,
       percent_rank() OVER (ORDER BY distance_km) AS d_norm
FROM stop_access
