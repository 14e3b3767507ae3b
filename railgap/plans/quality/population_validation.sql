-- uses: dated_readings
SELECT if(reading_date IS NULL, 'unknown', stdr_de_id) AS day_key,
       CASE WHEN reading_date IS NULL OR hour_of_day IS NULL THEN 'bad_time'
            WHEN (adstrd_code_se IN (SELECT adstrd_cd FROM zone_areas)) IS NOT TRUE THEN 'unknown_zone'
            WHEN tot_lvpop_co IS NULL OR tot_lvpop_co < 0 THEN 'bad_total'
            WHEN list_count(bands) < 28 THEN 'masked'
            WHEN abs(list_sum(bands) - tot_lvpop_co) > 0.01 THEN 'band_mismatch'
            ELSE 'valid' END AS verdict,
       count(*) AS row_count,
       coalesce(sum(tot_lvpop_co), 0)::DECIMAL(28, 4) AS population
FROM (SELECT *, list_value(*COLUMNS('male_')) AS bands FROM dated_readings)
GROUP BY ALL
