-- uses: located_stations
SELECT stops_no, stops_nm, xcrd, ycrd,
       min(sqrt((111 * (ycrd - lat))^2 + (88 * (xcrd - lot))^2)) AS station_km
FROM (SELECT *, row_number() OVER () AS line FROM bus_stops), located_stations
WHERE isfinite(xcrd) AND isfinite(ycrd)
GROUP BY line, stops_no, stops_nm, xcrd, ycrd
