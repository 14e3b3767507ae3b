-- uses: zone_points, located_stations
SELECT adstrd_cd, adstrd_nm, mean_population,
       if(relm_ar > 0, mean_population / (relm_ar / 1e6), NULL) AS people_per_km2,
       bldn_id, station_km,
       count(*) FILTER (station_km < 1) OVER (PARTITION BY adstrd_cd) AS stations_in_reach
FROM (
    SELECT *, sqrt((111 * (dong_lat - lat))^2 + (88 * (dong_lon - lot))^2) AS station_km
    FROM zone_points LEFT JOIN located_stations ON true
)
JOIN (
    SELECT adstrd_code_se AS adstrd_cd, avg(tot_lvpop_co) AS mean_population
    FROM living_population GROUP BY ALL
) USING (adstrd_cd)
QUALIFY row_number() OVER (PARTITION BY adstrd_cd ORDER BY station_km, bldn_id) = 1
