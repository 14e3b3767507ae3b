-- uses: underserved_report, stream_stop_demand, dated_readings
WITH zone_means AS (
    SELECT adstrd_code_se AS adstrd_cd, floor(sum(tot_lvpop_co)::DOUBLE / count(*)) AS people
    FROM dated_readings
    WHERE tot_lvpop_co >= 0 AND reading_date IS NOT NULL AND hour_of_day IS NOT NULL
    GROUP BY ALL
), cleaned_report AS (
    SELECT stops_no, row_number() OVER (ORDER BY score DESC, stops_no)::INT AS new_place
    FROM (
        SELECT stops_no,
               0.3e0 * percent_rank() OVER (ORDER BY people NULLS FIRST)
               + 0.4e0 * percent_rank() OVER (ORDER BY passengers NULLS FIRST)
               + 0.3e0 * d_norm AS score
        FROM ranked_candidates
        LEFT JOIN stream_stop_demand ON stops_id = stops_no
        LEFT JOIN zone_means USING (adstrd_cd)
    )
    QUALIFY new_place <= 100
)
SELECT stops_no, old_place, new_place,
       CASE WHEN old_place IS NULL THEN 'entered'
            WHEN new_place IS NULL THEN 'left'
            ELSE 'stayed' END AS movement
FROM (SELECT stops_no, place AS old_place FROM underserved_report)
FULL JOIN cleaned_report USING (stops_no)
