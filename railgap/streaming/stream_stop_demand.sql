-- uses: ridership_upsert
SELECT stops_id, count(*) AS route_months, sum(passengers)::BIGINT AS passengers,
       max(reg_ymd) AS last_reg_ymd
FROM ridership_upsert
GROUP BY stops_id
