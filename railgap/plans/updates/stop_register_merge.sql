-- uses: ingest_registers
WITH stored AS (
    SELECT stops_no, {'nm': stops_nm, 'x': x, 'y': y} AS before
    FROM (
        SELECT *,
               if(xcrd::VARCHAR LIKE '%nan', NULL, xcrd) AS x,
               if(ycrd::VARCHAR LIKE '%nan', NULL, ycrd) AS y
        FROM bus_stops
    )
    QUALIFY row_number() OVER (PARTITION BY stops_no ORDER BY x, y, stops_nm) = 1
), pulled AS (
    SELECT entity_id AS stops_no, {'nm': entity_nm, 'x': x, 'y': y} AS after
    FROM ingest_registers
    WHERE service_name = 'bus_stops' AND entity_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY page_id DESC, record_no DESC) = 1
)
SELECT stops_no, (coalesce(after, before)).nm AS stops_nm,
       (coalesce(after, before)).x AS xcrd, (coalesce(after, before)).y AS ycrd,
       CASE WHEN before IS NULL THEN 'inserted'
            WHEN after IS NULL THEN 'not_pulled'
            WHEN before IS NOT DISTINCT FROM after THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM stored FULL JOIN pulled USING (stops_no)
