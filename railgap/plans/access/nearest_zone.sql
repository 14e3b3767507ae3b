-- uses: stop_zones
SELECT stops_no, xcrd, ycrd, adstrd_cd, zone_km FROM stop_zones
