-- uses: scenario_candidates
SELECT scenario_id,
       row_number() OVER (PARTITION BY scenario_id ORDER BY dynamic_score DESC, stops_no)::INT AS place,
       stops_no, stops_nm, adstrd_nm, xcrd AS lon, ycrd AS lat, total_living_pop, distance_km,
       daily_total_on, p_norm, b_norm, d_norm, robust_score, dynamic_score
FROM scenario_candidates
WHERE report_place IS NOT NULL AND daily_total_on IS NOT NULL
