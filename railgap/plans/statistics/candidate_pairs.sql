-- uses: stop_access
-- The distance from every underserved stop to every underserved stop, itself included.
SELECT a.stops_no, b.stops_no AS other_no,
       sqrt((111 * (a.ycrd - b.ycrd))^2 + (88 * (a.xcrd - b.xcrd))^2) AS km
FROM stop_access AS a, stop_access AS b
WHERE a.distance_km >= 1 AND b.distance_km >= 1
