-- uses: ridership_totals
WITH months AS (
    SELECT stops_id, use_ym, try_strptime(use_ym, '%Y%m') AS month, sum(lenient_total)::BIGINT AS passengers
    FROM ridership_totals
    WHERE stops_id IS NOT NULL AND valid_month
    GROUP BY ALL
)
SELECT now.stops_id, now.use_ym, now.passengers, before.passengers AS previous_passengers,
       if(before.passengers > 0, now.passengers / before.passengers, NULL) AS growth_factor,
       sum(now.passengers) OVER (PARTITION BY now.stops_id, year(now.month) ORDER BY now.month)::BIGINT
           AS year_to_date
FROM months AS now
LEFT JOIN months AS before ON before.stops_id = now.stops_id AND before.month + INTERVAL 1 MONTH = now.month
