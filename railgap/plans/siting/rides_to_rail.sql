-- uses: stop_access
WITH RECURSIVE served AS (
    SELECT DISTINCT rte_no, stops_no FROM ridership JOIN stop_access ON stops_id = stops_no
), waves(rides, reached) AS (
    SELECT 0, list(stops_no) FROM stop_access WHERE distance_km < 1
    UNION ALL
    SELECT rides + 1, wider
    FROM (
        SELECT rides, reached, list_distinct(reached || (
            SELECT list(stops_no) FROM served
            WHERE rte_no IN (SELECT rte_no FROM served WHERE list_contains(reached, stops_no))
        )) AS wider
        FROM waves
    )
    WHERE len(wider) > len(reached)
)
SELECT stops_no, distance_km, min(rides) AS rides
FROM stop_access LEFT JOIN (SELECT rides, unnest(reached) AS stops_no FROM waves) USING (stops_no)
GROUP BY ALL
