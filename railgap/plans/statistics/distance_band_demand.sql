-- uses: stop_access
SELECT least(250 * floor(distance_km / 0.25e0), 3000)::INT AS band_m, count(*) AS stop_count,
       sum(daily_total_on)::BIGINT AS demand, avg(daily_total_on) AS mean_demand,
       quantile_cont(daily_total_on, 0.5) AS median_demand,
       quantile_cont(daily_total_on, 0.9) AS p90_demand
FROM stop_access
WHERE daily_total_on IS NOT NULL
GROUP BY ALL
