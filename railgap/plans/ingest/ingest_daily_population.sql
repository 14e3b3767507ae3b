-- uses: kept_records
SELECT page_id, record_no, texts['STDR_DE_ID'] AS stdr_de_id, texts['TMZON_PD_SE'] AS tmzon_pd_se,
       texts['ADSTRD_CODE_SE'] AS adstrd_code_se,
       try_cast(numbers['TOT_LVPOP_CO'] AS DECIMAL(18, 4)) AS tot_lvpop_co,
       coalesce(len([
           field FOR field IN map_keys(numbers) IF regexp_full_match(field, '(FE)?MALE_F\d+T\d+_LVPOP_CO')
       ]), 0)::INT AS bands_present
FROM kept_records
WHERE service_name = 'living_population'
