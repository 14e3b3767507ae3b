-- uses: ranked_candidates
SELECT adstrd_cd, adstrd_nm, count(*) AS stop_count,
       coalesce(sum(daily_total_on), 0)::BIGINT AS demand,
       count(*) FILTER (distance_km >= 1) AS underserved_stops,
       coalesce(sum(daily_total_on) FILTER (distance_km >= 1), 0)::BIGINT AS underserved_demand,
       if(demand > 0, sum(daily_total_on * distance_km) / demand, NULL) AS passenger_mean_km,
       first(stops_no ORDER BY robust_score DESC, stops_no) FILTER (distance_km >= 1) AS worst_stop,
       max(robust_score) AS worst_score
FROM stop_access
LEFT JOIN (SELECT stops_no, robust_score FROM ranked_candidates) USING (stops_no)
GROUP BY adstrd_cd, adstrd_nm
