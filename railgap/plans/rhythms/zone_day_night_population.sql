-- uses: dated_readings
SELECT adstrd_code_se, if(isodow(reading_date) >= 6, 'weekend', 'weekday') AS day_type, count(*) AS readings,
       avg(tot_lvpop_co) FILTER (hour_of_day BETWEEN 9 AND 17) AS day_mean,
       avg(tot_lvpop_co) FILTER (hour_of_day BETWEEN 0 AND 5) AS night_mean,
       if(night_mean > 0, day_mean / night_mean, NULL) AS day_night_ratio
FROM (SELECT adstrd_code_se, reading_date, hour_of_day, tot_lvpop_co FROM dated_readings)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY 1, 2
