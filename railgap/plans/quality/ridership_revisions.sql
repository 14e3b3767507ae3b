-- uses: ridership_upsert
SELECT use_ym, count(*) AS figures, count(*) FILTER (versions > 1) AS republished,
       sum(passengers)::BIGINT AS passengers,
       sum(all_versions - passengers)::BIGINT AS counted_twice,
       max(try_strptime(reg_ymd, '%Y%m%d')::DATE - last_day(try_strptime(use_ym, '%Y%m')))
           FILTER (regexp_full_match(reg_ymd, '[0-9]{8}'))::INT AS days_to_settle
FROM ridership_upsert
JOIN (
    SELECT use_ym, rte_no, stops_id, count(*) AS versions, sum(lenient_total) AS all_versions
    FROM ridership_totals
    WHERE valid_month
    GROUP BY ALL
) USING (use_ym, rte_no, stops_id)
GROUP BY use_ym
