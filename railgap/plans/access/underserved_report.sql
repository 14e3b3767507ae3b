-- uses: ranked_candidates
SELECT row_number() OVER (ORDER BY robust_score DESC, stops_no)::INT AS place, *
FROM ranked_candidates
QUALIFY place <= 100
