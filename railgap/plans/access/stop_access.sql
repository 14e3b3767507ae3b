-- uses: stop_zones, located_stations
SELECT stops_no, stops_nm, adstrd_cd, adstrd_nm, xcrd, ycrd, total_living_pop,
       round(min(sqrt((111 * (ycrd - lat))^2 + (88 * (xcrd - lot))^2)), 2) AS distance_km,
       daily_total_on
FROM stop_zones, located_stations
GROUP BY ALL
