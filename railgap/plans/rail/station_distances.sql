-- uses: located_stations
-- The distance between every stop code and every station.
SELECT stops_no, bldn_id, bldn_nm, line_nm,
       min(sqrt((111 * (ycrd - lat))^2 + (88 * (xcrd - lot))^2)) AS station_km
FROM bus_stops, located_stations
WHERE isfinite(xcrd) AND isfinite(ycrd)
GROUP BY ALL
