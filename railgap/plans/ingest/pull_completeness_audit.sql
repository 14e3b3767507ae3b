-- uses: latest_pages
SELECT *, kept IS NOT DISTINCT FROM announced AS is_complete
FROM (
    SELECT pull_id, service_name,
           count(*) AS page_count,
           count(*) FILTER (outcome = 'error') AS error_pages,
           max(announced) AS announced,
           sum(record_count)::BIGINT AS received,
           sum(if(is_kept, record_count, 0))::BIGINT AS kept
    FROM latest_pages
    GROUP BY ALL
)
