WITH marked AS (
    SELECT *, coalesce(isfinite(xcrd) AND isfinite(ycrd), false) AS located,
           located AND abs(xcrd) <= 180 AND abs(ycrd) <= 90 AND (xcrd <> 0 OR ycrd <> 0) AS plausible
    FROM bus_stops
), spreads AS (
    SELECT stops_no, max(sqrt((111 * (a.ycrd - b.ycrd))^2 + (88 * (a.xcrd - b.xcrd))^2)) AS spread_km
    FROM marked AS a JOIN marked AS b USING (stops_no)
    WHERE a.plausible AND b.plausible
    GROUP BY stops_no
)
SELECT stops_no, count(*) AS row_count, count(DISTINCT stops_nm) AS name_count,
       count(*) FILTER (NOT located) AS unlocated_rows,
       count(*) FILTER (located AND NOT plausible) AS implausible_rows,
       max(spread_km) AS spread_km
FROM marked LEFT JOIN spreads USING (stops_no)
GROUP BY stops_no
HAVING count(*) > 1 OR NOT bool_and(plausible)
