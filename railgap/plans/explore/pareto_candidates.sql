-- uses: ranked_candidates
SELECT stops_no, adstrd_cd, total_living_pop, daily_total_on, distance_km
FROM ranked_candidates AS stop
WHERE NOT EXISTS (
    FROM ranked_candidates AS other
    WHERE other.p_norm >= stop.p_norm AND other.b_norm >= stop.b_norm AND other.d_norm >= stop.d_norm
      AND (other.p_norm > stop.p_norm OR other.b_norm > stop.b_norm OR other.d_norm > stop.d_norm)
)
