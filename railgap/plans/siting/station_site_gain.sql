-- uses: candidate_pairs
SELECT pair.stops_no, count(*) AS stops_covered,
       coalesce(sum(daily_total_on), 0)::BIGINT AS demand_covered,
       coalesce(sum(daily_total_on * (distance_km - km)), 0) AS passenger_km_saved
FROM candidate_pairs AS pair JOIN stop_access AS covered ON covered.stops_no = pair.other_no
WHERE km < 1
GROUP BY pair.stops_no
