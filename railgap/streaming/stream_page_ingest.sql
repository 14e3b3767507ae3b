-- uses: parsed_attempts
SELECT pull_id, row_no, page_id, service_name,
       nullif(json_extract_string(record, CASE service_name
           WHEN 'bus_stops' THEN 'STOPS_NO' WHEN 'subway_stations' THEN 'BLDN_ID'
           WHEN 'zone_areas' THEN 'ADSTRD_CD' WHEN 'ridership' THEN 'STOPS_ID'
           WHEN 'living_population' THEN 'ADSTRD_CODE_SE' END), '') AS entity_id
FROM (
    SELECT pull_id, page_id, service_name, unnest(records) AS record,
           start_idx + generate_subscripts(records, 1) - 1 AS row_no
    FROM parsed_attempts
)
QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, row_no)
