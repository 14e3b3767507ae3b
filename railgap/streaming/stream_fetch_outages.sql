WITH failures AS (
    SELECT service_name, fetched_at, http_status,
           fetched_at > lag(fetched_at) OVER (PARTITION BY service_name ORDER BY fetched_at)
                        + INTERVAL 10 MINUTES AS is_new
    FROM api_pages
    WHERE http_status IS DISTINCT FROM 200
)
SELECT service_name, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
       count(*) AS failures, count(*) - count(http_status) AS unanswered
FROM (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY service_name ORDER BY fetched_at) AS outage
    FROM failures
)
GROUP BY service_name, outage
