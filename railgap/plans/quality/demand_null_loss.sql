-- uses: ridership_totals
SELECT stops_id, count(*) AS row_count, count(*) - count(strict_total) AS rows_with_null,
       sum(strict_total)::BIGINT AS strict_demand,
       sum(lenient_total)::BIGINT AS lenient_demand,
       lenient_demand - coalesce(strict_demand, 0) AS lost_passengers
FROM ridership_totals
WHERE stops_id IS NOT NULL
GROUP BY stops_id
