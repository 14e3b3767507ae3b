-- uses: dated_readings
SELECT adstrd_code_se, reading_date, count(*) AS readings,
       count(DISTINCT hour_of_day)::INT AS hours_seen,
       sum(tot_lvpop_co)::DECIMAL(28, 4) AS population,
       max(tot_lvpop_co) AS peak_population,
       first(hour_of_day ORDER BY tot_lvpop_co DESC, hour_of_day) AS peak_hour
FROM (SELECT DISTINCT adstrd_code_se, reading_date, hour_of_day, tot_lvpop_co FROM dated_readings)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
