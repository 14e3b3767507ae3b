-- uses: ranked_candidates
SELECT stops_no, nullif(stops_nm, '') AS stops_nm, adstrd_cd, nullif(adstrd_nm, '') AS adstrd_nm,
       xcrd AS lon, ycrd AS lat, total_living_pop, distance_km, daily_total_on,
       p_norm, b_norm, d_norm, robust_score
FROM ranked_candidates
WHERE daily_total_on IS NOT NULL
