-- uses: underserved_report
SELECT place, stops_no, adstrd_cd, total_living_pop, distance_km, daily_total_on, robust_score
FROM underserved_report
