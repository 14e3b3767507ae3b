-- uses: ridership_totals
SELECT month_key, verdict, count(*) AS row_count, sum(lenient_total)::BIGINT AS passengers
FROM (
    SELECT if(valid_month, use_ym, 'unknown') AS month_key, lenient_total,
           CASE WHEN stops_id IS NULL OR rte_no IS NULL THEN 'missing_key'
                WHEN NOT valid_month THEN 'bad_month'
                WHEN stops_id NOT IN (SELECT stops_no FROM bus_stops) THEN 'unknown_stop'
                WHEN strict_total IS NULL THEN 'missing_count'
                WHEN list_min(counts) < 0 THEN 'negative_count'
                WHEN row_number() OVER (PARTITION BY stops_id, use_ym, rte_no, rte_nm, reg_ymd, counts) > 1
                     THEN 'repeat'
                ELSE 'valid' END AS verdict
    FROM ridership_totals
)
GROUP BY ALL
