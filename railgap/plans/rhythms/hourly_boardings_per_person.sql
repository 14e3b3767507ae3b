-- uses: stop_access, stop_hourly_profile, dated_readings
SELECT *, if(mean_population > 0, boardings / mean_population, NULL) AS boardings_per_person
FROM (
    SELECT adstrd_cd, hour_of_day, sum(boardings)::BIGINT AS boardings
    FROM stop_access JOIN stop_hourly_profile ON stops_id = stops_no
    GROUP BY ALL
)
LEFT JOIN (
    SELECT adstrd_code_se AS adstrd_cd, hour_of_day, avg(tot_lvpop_co) AS mean_population
    FROM dated_readings
    GROUP BY ALL
) USING (adstrd_cd, hour_of_day)
