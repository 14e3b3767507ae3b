-- uses: stop_access
WITH RECURSIVE named AS (
    SELECT *, nullif(translate(trim(nfc_normalize(stops_nm), ' '),
                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM stop_access
), links AS (
    SELECT a.stops_no, b.stops_no AS other_no
    FROM named AS a JOIN named AS b USING (name)
    WHERE sqrt((111 * (a.ycrd - b.ycrd))^2 + (88 * (a.xcrd - b.xcrd))^2) <= 0.1e0
), linked(stops_no, origin) AS (
    SELECT stops_no, stops_no FROM stop_access
    UNION
    SELECT other_no, origin FROM linked JOIN links USING (stops_no)
)
SELECT linked.stops_no, min(origin) AS complex_id, count(*) AS complex_stops,
       coalesce(sum(daily_total_on), 0)::BIGINT AS complex_demand
FROM linked JOIN stop_access ON stop_access.stops_no = origin
GROUP BY linked.stops_no
