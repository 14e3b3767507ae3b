-- uses: ridership_totals
SELECT stops_id AS stops_no, sum(strict_total)::BIGINT AS total_passengers
FROM ridership_totals
GROUP BY stops_id
