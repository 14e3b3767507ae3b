-- uses: ranked_candidates
SELECT cell_km, floor(88 * xcrd / cell_km)::BIGINT AS cell_x, floor(111 * ycrd / cell_km)::BIGINT AS cell_y,
       count(*) AS stop_count, coalesce(sum(daily_total_on), 0)::BIGINT AS demand,
       count(robust_score) AS underserved_stops, avg(robust_score) AS mean_score
FROM stop_access
LEFT JOIN (SELECT stops_no, robust_score FROM ranked_candidates) USING (stops_no),
     (VALUES (1), (4), (16)) AS sizes(cell_km)
GROUP BY ALL
