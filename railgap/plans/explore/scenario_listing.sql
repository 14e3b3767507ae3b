-- uses: scenario_export
SELECT scenario_id, place, stops_nm AS stop_name, adstrd_nm AS zone_name, distance_km AS station_km,
       total_living_pop AS living_pop, daily_total_on AS passengers, dynamic_score AS vulnerability_score
FROM scenario_export
WHERE place <= 100
