-- uses: stop_access
SELECT * FROM stop_access WHERE distance_km >= 1
