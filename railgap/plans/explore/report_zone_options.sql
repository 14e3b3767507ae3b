-- uses: underserved_report
SELECT row_number() OVER (ORDER BY adstrd_nm)::INT AS option_no, adstrd_nm
FROM underserved_report
WHERE daily_total_on IS NOT NULL AND adstrd_nm IS NOT NULL
GROUP BY adstrd_nm
