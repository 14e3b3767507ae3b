-- uses: kept_records
SELECT service_name, page_id, record_no, texts[code] AS entity_id, texts[title] AS entity_nm,
       numbers[east]::DOUBLE AS x, numbers[north]::DOUBLE AS y
FROM kept_records
JOIN (
    VALUES ('bus_stops', 'STOPS_NO', 'STOPS_NM', 'XCRD', 'YCRD'),
           ('subway_stations', 'BLDN_ID', 'BLDN_NM', 'LOT', 'LAT'),
           ('zone_areas', 'ADSTRD_CD', 'ADSTRD_NM', 'XCNTS_VALUE', 'YDNTS_VALUE')
) AS fields(service_name, code, title, east, north) USING (service_name)
