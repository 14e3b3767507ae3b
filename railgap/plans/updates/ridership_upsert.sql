-- uses: ridership_totals
SELECT use_ym, rte_no, stops_id, reg_ymd, lenient_total AS passengers
FROM ridership_totals
WHERE use_ym IS NOT NULL AND rte_no IS NOT NULL AND stops_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY use_ym, rte_no, stops_id ORDER BY reg_ymd DESC NULLS LAST, lenient_total DESC
) = 1
