-- uses: latest_pages
WITH all_records AS (
    SELECT *, count(*) OVER (PARTITION BY service_name) AS records_total
    FROM (SELECT service_name, page_id, unnest(records) AS record FROM latest_pages)
)
SELECT service_name, field_name, records_total,
       count(*) AS records_with,
       count(*) FILTER (json_extract_string(record, '/' || field_name) <> '') AS records_filled,
       min(page_id) AS first_page_id
FROM (SELECT *, unnest(json_keys(record)) AS field_name FROM all_records)
GROUP BY ALL
