-- uses: stop_access
SELECT nullif(stops_nm, '') AS stops_nm, nullif(adstrd_nm, '') AS adstrd_nm,
       xcrd, ycrd, total_living_pop, distance_km, daily_total_on
FROM stop_access
