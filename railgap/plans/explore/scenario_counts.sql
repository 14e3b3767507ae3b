-- uses: scenario_candidates
SELECT scenario_id,
       count(daily_total_on) FILTER (report_place IS NOT NULL) AS report_stops,
       count(daily_total_on) AS candidate_stops,
       report_stops > 0 AS show_views
FROM weight_scenarios
LEFT JOIN scenario_candidates USING (scenario_id)
GROUP BY scenario_id
