-- uses: stop_access
SELECT rte_no, count(DISTINCT stops_no) AS stop_count,
       count(DISTINCT stops_no) FILTER (distance_km >= 1) AS underserved_stops,
       sum(lenient_total)::BIGINT AS passengers,
       sum(if(distance_km >= 1, lenient_total, 0))::BIGINT AS underserved_passengers,
       if(passengers > 0, underserved_passengers / passengers, NULL) AS underserved_share,
       min(distance_km) AS closest_km
FROM ridership_totals JOIN stop_access ON stops_id = stops_no
WHERE rte_no IS NOT NULL
GROUP BY rte_no
