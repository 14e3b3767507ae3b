-- uses: scenario_export
SELECT scenario_id, depth::INT AS depth,
       if(depth >= 1, adstrd_nm, NULL) AS adstrd_nm,
       if(depth = 2, stops_nm, NULL) AS stops_nm,
       count(*) AS stop_count,
       sum(daily_total_on)::BIGINT AS demand,
       sum(dynamic_score * daily_total_on) / nullif(sum(daily_total_on), 0) AS mean_score,
       if(count(DISTINCT [distance_km]) = 1, min(distance_km), NULL) AS distance_km,
       if(count(DISTINCT [total_living_pop]) = 1, min(total_living_pop), NULL) AS total_living_pop
FROM scenario_export, range(3) AS depths(depth)
GROUP BY 1, 2, 3, 4
