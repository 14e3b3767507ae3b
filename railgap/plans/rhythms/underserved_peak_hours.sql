-- uses: stop_access, stop_hourly_profile
SELECT stops_no,
       first(hour_of_day ORDER BY boardings DESC, hour_of_day) AS peak_on_hour,
       max(boardings) AS peak_boardings,
       first(hour_of_day ORDER BY alightings DESC, hour_of_day) AS peak_off_hour,
       max(alightings) AS peak_alightings,
       sum(share_of_day) FILTER (hour_of_day IN (7, 8, 17, 18)) AS rush_share
FROM stop_access JOIN stop_hourly_profile ON stops_id = stops_no
WHERE distance_km >= 1
GROUP BY stops_no
