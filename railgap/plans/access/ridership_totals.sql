-- Ridership rows with their hourly counts as lists, and their totals under both rules for nulls.
SELECT *,
       CASE WHEN list_count(counts) = len(counts) THEN trunc(list_sum(counts))::BIGINT END AS strict_total,
       coalesce(trunc(list_sum(counts)), 0)::BIGINT AS lenient_total
FROM (
    SELECT stops_id, use_ym, rte_no, rte_nm, reg_ymd,
           coalesce(regexp_full_match(use_ym, '[0-9]{4}(0[1-9]|1[0-2])'), false) AS valid_month,
           list_value(*COLUMNS('^hr_')) AS counts,
           list_value(*COLUMNS('^hr_.*_on$')) AS ons,
           list_value(*COLUMNS('^hr_.*_off$')) AS offs
    FROM ridership
)
