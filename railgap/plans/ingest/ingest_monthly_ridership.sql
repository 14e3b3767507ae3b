-- uses: kept_records
SELECT page_id, record_no, texts['USE_YM'] AS use_ym, texts['RTE_NO'] AS rte_no,
       texts['RTE_NM'] AS rte_nm, texts['STOPS_ID'] AS stops_id, texts['REG_YMD'] AS reg_ymd,
       coalesce(len(counts), 0)::INT AS counts_present,
       CASE WHEN len(counts) = 48 THEN trunc(list_sum(counts))::BIGINT END AS row_total
FROM (
    SELECT *,
           [e.value::DOUBLE FOR e IN map_entries(numbers)
            IF regexp_full_match(e.key, 'HR_(1?[0-9]|2[0-3])_(ON|OFF)')] AS counts
    FROM kept_records
    WHERE service_name = 'ridership'
)
