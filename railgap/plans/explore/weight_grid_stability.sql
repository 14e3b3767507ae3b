-- uses: stop_access
WITH ranks AS (
    SELECT stops_no,
           rank() OVER (ORDER BY total_living_pop NULLS FIRST) - 1 AS p,
           rank() OVER (ORDER BY daily_total_on NULLS FIRST) - 1 AS b,
           rank() OVER (ORDER BY distance_km) - 1 AS d
    FROM stop_access
    WHERE distance_km >= 1
), places AS (
    SELECT stops_no,
           row_number() OVER (PARTITION BY i, j, k ORDER BY i * p + j * b + k * d DESC, stops_no) AS place
    FROM ranks, range(11) AS first(i), range(11) AS second(j), range(11) AS third(k)
    WHERE i + j + k > 0
)
SELECT stops_no, count(*)::INT AS times_in_top, count(*) FILTER (place = 1)::INT AS times_first,
       min(place)::INT AS best_place
FROM places
WHERE place <= 100
GROUP BY stops_no
