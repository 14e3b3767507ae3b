-- uses: dated_readings
WITH uncovered AS (
    SELECT adstrd_cd, reading_date + to_hours(hour_of_day) AS slot
    FROM zone_areas,
         (SELECT DISTINCT reading_date FROM dated_readings WHERE reading_date IS NOT NULL),
         range(24) AS hours(hour_of_day)
    EXCEPT
    SELECT adstrd_code_se, reading_date + to_hours(hour_of_day)
    FROM dated_readings
    WHERE tot_lvpop_co IS NOT NULL
)
SELECT adstrd_cd, strftime(min(slot), '%Y%m%d%H') AS first_slot,
       strftime(max(slot), '%Y%m%d%H') AS last_slot, count(*)::INT AS hours_missing
FROM (
    SELECT *, slot - to_hours(row_number() OVER (PARTITION BY adstrd_cd ORDER BY slot)) AS run
    FROM uncovered
)
GROUP BY adstrd_cd, run
