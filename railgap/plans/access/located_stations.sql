SELECT DISTINCT * FROM subway_stations WHERE isfinite(lot) AND isfinite(lat)
