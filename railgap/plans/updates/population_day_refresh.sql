-- uses: ingest_daily_population
WITH pulled AS (
    SELECT *, true AS is_refreshed
    FROM ingest_daily_population
    QUALIFY row_number() OVER (
        PARTITION BY stdr_de_id, tmzon_pd_se, adstrd_code_se ORDER BY page_id DESC, record_no DESC
    ) = 1
)
SELECT stdr_de_id, adstrd_code_se, count(*) AS row_count, count(is_refreshed) AS refreshed_rows,
       sum(tot_lvpop_co)::DECIMAL(28, 4) AS population
FROM (
    FROM pulled
    UNION ALL BY NAME
    FROM living_population ANTI JOIN pulled USING (stdr_de_id, tmzon_pd_se, adstrd_code_se)
)
WHERE stdr_de_id IS NOT NULL AND tmzon_pd_se IS NOT NULL AND adstrd_code_se IS NOT NULL
GROUP BY ALL
