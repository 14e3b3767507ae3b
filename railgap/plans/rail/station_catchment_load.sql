-- uses: stop_access
SELECT bldn_id, bldn_nm, count(stops_no) AS stop_count,
       coalesce(sum(daily_total_on), 0)::BIGINT AS demand,
       count(*) FILTER (distance_km >= 1) AS underserved_stops,
       coalesce(sum(daily_total_on) FILTER (distance_km >= 1), 0)::BIGINT AS underserved_demand,
       max(distance_km) AS farthest_km
FROM located_stations
LEFT JOIN (
    SELECT stop_access.*, bldn_id
    FROM stop_access, located_stations
    QUALIFY row_number() OVER (
        PARTITION BY stops_no ORDER BY sqrt((111 * (ycrd - lat))^2 + (88 * (xcrd - lot))^2), bldn_id
    ) = 1
) USING (bldn_id)
GROUP BY bldn_id, bldn_nm
