-- uses: latest_pages
WITH pulls AS (
    SELECT pull_id, service_name, max(period_key) AS period_key,
           arg_min(end_idx - start_idx + 1, start_idx) AS size,
           coalesce(max(announced), 1) AS total
    FROM latest_pages
    GROUP BY ALL
), needed AS (
    SELECT *, unnest(generate_series(1, total, size)) AS start_idx FROM pulls
)
SELECT pull_id, needed.service_name, needed.period_key, start_idx, start_idx + size - 1 AS end_idx,
       CASE WHEN outcome IS NULL THEN 'never_asked'
            WHEN outcome IN ('error', 'end') THEN 'failed'
            WHEN record_count < size AND record_count < total - start_idx + 1 THEN 'partial' END AS reason
FROM needed
LEFT JOIN latest_pages USING (pull_id, start_idx)
WHERE reason IS NOT NULL
