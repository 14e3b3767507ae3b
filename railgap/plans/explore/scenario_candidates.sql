-- uses: underserved_report, scenario_weights
-- Each scenario with the candidates that its zone choice keeps.
SELECT scenario_id, stop.*, report.place AS report_place,
       w_pop * stop.p_norm + w_on * stop.b_norm + w_dist * stop.d_norm AS dynamic_score
FROM weight_scenarios
JOIN scenario_weights USING (scenario_id)
JOIN ranked_candidates AS stop
  ON coalesce(len(selected_zones), 0) = 0 OR list_contains(selected_zones, stop.adstrd_nm)
LEFT JOIN underserved_report AS report ON report.stops_no = stop.stops_no
