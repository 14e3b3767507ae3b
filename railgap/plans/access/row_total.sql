-- uses: ridership_totals
SELECT stops_id, use_ym, rte_no, reg_ymd, strict_total AS row_total FROM ridership_totals
