-- uses: stop_access
SELECT stops_no, distance_km,
       min(2 * 6371.0088e0 * asin(sqrt(
           sin(radians(lat - ycrd) / 2)^2
           + cos(radians(lat)) * cos(radians(ycrd)) * sin(radians(lot - xcrd) / 2)^2
       ))) AS great_circle_km,
       coalesce((distance_km >= 1) <> (round(great_circle_km, 2) >= 1), false) AS changes_side
FROM stop_access
LEFT JOIN located_stations ON abs(lat) <= 90
WHERE abs(ycrd) <= 90
GROUP BY stops_no, distance_km
