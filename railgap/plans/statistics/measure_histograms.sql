-- uses: underserved_report
SELECT measure_name, if(number < 1, 0, 2^floor(log2(greatest(number, 1))))::BIGINT AS bin_low,
       count(*) AS stop_count,
       count(*) FILTER (distance_km >= 1) AS candidate_stops,
       count(*) FILTER (stops_no IN (SELECT stops_no FROM underserved_report)) AS report_stops
FROM (
    SELECT stops_no, distance_km, unnest(['population', 'demand', 'distance_m']) AS measure_name,
           unnest([total_living_pop, daily_total_on, round(1000 * distance_km)::BIGINT]) AS number
    FROM stop_access
)
WHERE number IS NOT NULL
GROUP BY 1, 2
