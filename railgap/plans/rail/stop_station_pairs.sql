-- uses: station_distances
SELECT stops_no, bldn_id, line_nm, station_km FROM station_distances WHERE station_km < 1
