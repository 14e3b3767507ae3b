-- Population rows with their day and hour parsed, null where malformed.
SELECT *,
       CASE WHEN regexp_full_match(stdr_de_id, '[0-9]{8}')
            THEN try_strptime(stdr_de_id, '%Y%m%d')::DATE END AS reading_date,
       CASE WHEN regexp_full_match(tmzon_pd_se, '[01][0-9]|2[0-3]')
            THEN try_cast(tmzon_pd_se AS INT) END AS hour_of_day
FROM living_population
