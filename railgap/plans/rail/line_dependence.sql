-- uses: stop_access
WITH reached AS (
    SELECT line_nm, stops_no, daily_total_on, count(*) OVER (PARTITION BY stops_no) = 1 AS is_sole
    FROM stop_access
    JOIN located_stations ON sqrt((111 * (ycrd - lat))^2 + (88 * (xcrd - lot))^2) < 1
    WHERE line_nm IS NOT NULL
    GROUP BY line_nm, stops_no, daily_total_on
)
SELECT line_nm, count(stops_no) AS stops_reached,
       coalesce(sum(daily_total_on), 0)::BIGINT AS demand_reached,
       count(*) FILTER (is_sole) AS sole_stops,
       coalesce(sum(daily_total_on) FILTER (is_sole), 0)::BIGINT AS sole_demand
FROM (SELECT DISTINCT line_nm FROM located_stations WHERE line_nm IS NOT NULL)
LEFT JOIN reached USING (line_nm)
GROUP BY line_nm
