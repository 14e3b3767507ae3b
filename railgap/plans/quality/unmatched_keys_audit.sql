SELECT table_name, code, count(*) AS row_count,
       table_name = 'ridership' AND EXISTS (FROM bus_stops WHERE node_id = code) AS is_node_id
FROM (
    SELECT 'ridership', stops_id FROM ridership ANTI JOIN bus_stops ON stops_id = stops_no
    UNION ALL
    SELECT 'bus_stops', stops_no FROM bus_stops ANTI JOIN ridership ON stops_id = stops_no
    UNION ALL
    SELECT 'living_population', adstrd_code_se
    FROM living_population ANTI JOIN zone_areas ON adstrd_code_se = adstrd_cd
    UNION ALL
    SELECT 'zone_areas', adstrd_cd FROM zone_areas ANTI JOIN living_population ON adstrd_code_se = adstrd_cd
) AS lost(table_name, code)
WHERE code IS NOT NULL
GROUP BY table_name, code
