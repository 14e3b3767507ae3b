-- uses: station_distances
SELECT stops_no, row_number() OVER (PARTITION BY stops_no ORDER BY station_km, bldn_id)::INT AS nearness,
       bldn_id, bldn_nm, line_nm, station_km
FROM station_distances
QUALIFY nearness <= 3
