WITH pulls(service_name, period_key, starts) AS (
    VALUES ('bus_stops', NULL, range(1, 13000, 1000)),
           ('subway_stations', NULL, range(1, 2000, 1000)),
           ('zone_areas', NULL, range(1, 1000, 1000))
    UNION ALL
    SELECT 'ridership', (202500 + month)::VARCHAR, [1] FROM range(1, 13) AS months(month)
    UNION ALL
    SELECT 'living_population', strftime(DATE '2025-01-01' + day::INT, '%Y%m%d'), range(1, 12000, 1000)
    FROM range(365) AS days(day)
), plan AS (
    SELECT service_name, period_key, unnest(starts) AS start_idx FROM pulls
)
SELECT concat('json/', service_name, '/', start_idx, '/', start_idx + 999, '/', period_key) AS request_path,
       service_name, period_key, start_idx, start_idx + 999 AS end_idx,
       (SELECT count(*) FROM api_pages AS made
        WHERE made.service_name = plan.service_name
          AND made.period_key IS NOT DISTINCT FROM plan.period_key
          AND made.start_idx = plan.start_idx AND made.end_idx = plan.start_idx + 999) AS attempts
FROM plan
