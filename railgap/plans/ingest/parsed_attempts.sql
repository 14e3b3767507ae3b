-- Every request with the records of its answer.
SELECT * EXCLUDE (body, envelope),
       CASE WHEN json_type(envelope, '$.row') = 'ARRAY'
            THEN json_extract(envelope, '$.row[*]') END AS records,
       coalesce(len(records), 0)::INT AS record_count,
       CASE WHEN len(records) >= end_idx - start_idx + 1 THEN 'full'
            WHEN records IS NOT NULL THEN 'short'
            WHEN NOT list_contains(json_keys(body), service_name) THEN 'end'
            ELSE 'error' END AS outcome,
       CASE WHEN records IS NOT NULL
            THEN try_cast(json_extract_string(envelope, '$.list_total_count') AS BIGINT) END AS announced
FROM (
    SELECT *,
           json_extract(body, '/' || if(service_name IN ('ridership', 'living_population'),
                                        service_name, json_keys(body)[1])) AS envelope
    FROM (
        SELECT * EXCLUDE (body_text),
               CASE WHEN json_valid(body_text) AND regexp_matches(body_text, '^\s*\{')
                    THEN body_text END AS body
        FROM api_pages
    )
)
