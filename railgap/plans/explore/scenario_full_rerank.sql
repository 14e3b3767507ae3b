-- uses: scenario_candidates
SELECT scenario_id,
       row_number() OVER (PARTITION BY scenario_id ORDER BY dynamic_score DESC, stops_no)::INT AS place,
       stops_no, adstrd_nm, dynamic_score, report_place
FROM scenario_candidates
QUALIFY place <= 100
