-- uses: ridership_totals
SELECT stops_id, sum(list_sum([count FOR count IN counts IF count > 0]))::BIGINT AS passengers
FROM ridership_totals
WHERE stops_id IS NOT NULL
GROUP BY stops_id
QUALIFY passengers * 1000 >= sum(passengers) OVER ()
