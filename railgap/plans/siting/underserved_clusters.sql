-- uses: candidate_pairs
WITH RECURSIVE neighbours AS (
    FROM candidate_pairs WHERE km <= 0.5
), cores AS (
    SELECT stops_no FROM neighbours GROUP BY stops_no HAVING count(*) >= 4
), linked(stops_no, origin) AS (
    SELECT stops_no, stops_no FROM cores
    UNION
    SELECT other_no, origin FROM linked JOIN neighbours USING (stops_no) WHERE other_no IN (FROM cores)
), members AS (
    SELECT neighbours.stops_no, first(origin ORDER BY km, other_no, origin) AS cluster_id
    FROM neighbours JOIN linked ON linked.stops_no = other_no
    GROUP BY neighbours.stops_no
)
SELECT stops_no,
       CASE WHEN stops_no IN (FROM cores) THEN 'core'
            WHEN cluster_id IS NOT NULL THEN 'border' ELSE 'noise' END AS stop_role,
       cluster_id,
       if(cluster_id IS NULL, NULL, count(*) OVER cluster) AS cluster_stops,
       if(cluster_id IS NULL, NULL, sum(coalesce(daily_total_on, 0)) OVER cluster)::BIGINT AS cluster_demand
FROM stop_access LEFT JOIN members USING (stops_no)
WHERE distance_km >= 1
WINDOW cluster AS (PARTITION BY cluster_id)
