-- uses: latest_pages
-- The records that ingestion keeps: their filled fields, and those of them that spell a number.
SELECT service_name, page_id, record_no,
       map_from_entries([e FOR e IN entries IF e.value <> '']) AS texts,
       map_from_entries([
           e FOR e IN entries
           IF regexp_full_match(e.value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
       ]) AS numbers
FROM (
    SELECT service_name, page_id, generate_subscripts(records, 1)::INT AS record_no,
           map_entries(json_transform(unnest(records), '"MAP(VARCHAR, VARCHAR)"')) AS entries
    FROM latest_pages
    WHERE is_kept
)
