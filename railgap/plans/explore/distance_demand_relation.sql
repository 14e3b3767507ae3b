-- uses: scenario_export
SELECT scenario_id, count(*) AS pairs,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS pearson_r,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (SELECT scenario_id, distance_km AS x, daily_total_on AS y FROM scenario_export)
WHERE x IS NOT NULL
GROUP BY scenario_id
