-- uses: ranked_candidates, candidate_pairs
WITH centred AS (
    SELECT stops_no, robust_score - avg(robust_score) OVER () AS z FROM ranked_candidates
), products AS (
    SELECT pair.stops_no, km, a.z * b.z AS product
    FROM candidate_pairs AS pair
    JOIN centred AS a ON a.stops_no = pair.stops_no
    JOIN centred AS b ON b.stops_no = pair.other_no
    WHERE pair.stops_no <> pair.other_no AND km <= 2
)
SELECT radius_m, count(product) // 2 AS neighbour_pairs,
       (SELECT count(*) FROM centred) - count(DISTINCT stops_no) AS isolated_stops,
       avg(product) / (SELECT if(min(z) < max(z), avg(z * z), NULL) FROM centred) AS morans_i
FROM (VALUES (500), (1000), (2000)) AS radii(radius_m)
LEFT JOIN products ON km <= radius_m / 1000
GROUP BY radius_m
