-- uses: underserved_report, ingest_registers
WITH updates AS (
    SELECT entity_id AS bldn_id, x AS lot, y AS lat
    FROM ingest_registers
    WHERE service_name = 'subway_stations' AND entity_id IS NOT NULL AND isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY page_id DESC, record_no DESC) = 1
), remeasured AS (
    SELECT stops_no, total_living_pop, daily_total_on, distance_km AS old_km,
           round(min(sqrt((111 * (ycrd - lat))^2 + (88 * (xcrd - lot))^2)), 2) AS new_km
    FROM stop_access,
         (FROM updates UNION ALL BY NAME FROM located_stations ANTI JOIN updates USING (bldn_id))
    GROUP BY ALL
), new_report AS (
    SELECT stops_no, row_number() OVER (ORDER BY score DESC, stops_no)::INT AS new_place
    FROM (
        SELECT stops_no,
               0.3e0 * percent_rank() OVER (ORDER BY total_living_pop NULLS FIRST)
               + 0.4e0 * percent_rank() OVER (ORDER BY daily_total_on NULLS FIRST)
               + 0.3e0 * percent_rank() OVER (ORDER BY new_km) AS score
        FROM remeasured
        WHERE new_km >= 1
    )
    QUALIFY new_place <= 100
)
SELECT stops_no, old_place, new_place, old_km, new_km,
       CASE WHEN old_place IS NULL THEN 'entered'
            WHEN new_place IS NULL THEN 'left'
            ELSE 'stayed' END AS movement
FROM remeasured
LEFT JOIN (SELECT stops_no, place AS old_place FROM underserved_report) USING (stops_no)
LEFT JOIN new_report USING (stops_no)
WHERE old_place IS NOT NULL OR new_place IS NOT NULL
