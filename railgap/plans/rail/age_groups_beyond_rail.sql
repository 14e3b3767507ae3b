-- uses: zone_station_gap
WITH zone_means AS (
    SELECT stations_in_reach = 0 AS is_remote, avg(COLUMNS('male_'))
    FROM living_population JOIN zone_station_gap ON adstrd_code_se = adstrd_cd
    GROUP BY adstrd_cd, stations_in_reach
    UNION ALL BY NAME
    SELECT false AS is_remote
)
SELECT split_part(band, '_', 1) AS sex, split_part(band, '_', 2)[2:] AS age_band,
       coalesce(sum(figure), 0) AS people,
       coalesce(sum(figure) FILTER (is_remote), 0) AS remote_people,
       if(people > 0, remote_people / people, NULL) AS remote_share
FROM zone_means UNPIVOT INCLUDE NULLS (figure FOR band IN (COLUMNS('male_')))
GROUP BY band
