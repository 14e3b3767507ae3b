-- uses: parsed_attempts
-- The last attempt at each page, and whether an earlier page has ended its pull.
SELECT *,
       NOT coalesce(bool_or(
           CASE service_name WHEN 'ridership' THEN outcome <> 'full'
                             WHEN 'living_population' THEN outcome IN ('short', 'end')
                             ELSE outcome IN ('end', 'error') END
       ) OVER (PARTITION BY pull_id ORDER BY start_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       false) AS is_kept
FROM (
    SELECT *, count(*) OVER (PARTITION BY pull_id, start_idx) AS attempts
    FROM parsed_attempts
    QUALIFY page_id = max(page_id) OVER (PARTITION BY pull_id, start_idx)
)
