-- uses: ridership_totals
WITH lost AS (
    SELECT stops_id, sum(lenient_total)::BIGINT AS passengers
    FROM ridership_totals ANTI JOIN bus_stops ON stops_no = stops_id
    WHERE stops_id IS NOT NULL
    GROUP BY stops_id
), fits AS (
    SELECT stops_id, doubt, repair, min(stops_no) AS stops_no
    FROM lost, bus_stops,
         (VALUES (1, 'outer_spaces'), (2, 'leading_zeros'), (3, 'node_id')) AS ways(doubt, repair)
    WHERE CASE doubt WHEN 1 THEN nullif(trim(stops_id, ' '), '') = trim(stops_no, ' ')
                     WHEN 2 THEN nullif(ltrim(trim(stops_id, ' '), '0'), '') = ltrim(trim(stops_no, ' '), '0')
                     ELSE nullif(stops_id, '') = node_id END
    GROUP BY ALL
    HAVING count(DISTINCT stops_no) = 1
)
SELECT stops_id, passengers, arg_min(stops_no, doubt) AS stops_no, arg_min(repair, doubt) AS repair
FROM lost LEFT JOIN fits USING (stops_id)
GROUP BY ALL
