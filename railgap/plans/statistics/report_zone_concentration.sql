-- uses: underserved_report
WITH listed AS (
    SELECT adstrd_cd, adstrd_nm, count(*) AS report_stops, count(*) / sum(count(*)) OVER () AS report_share
    FROM underserved_report GROUP BY adstrd_cd, adstrd_nm
), eligible AS (
    SELECT adstrd_cd, count(*) AS candidate_stops, count(*) / sum(count(*)) OVER () AS candidate_share
    FROM ranked_candidates GROUP BY adstrd_cd
)
SELECT (row_number() OVER by_size)::INT AS zone_place, adstrd_cd, adstrd_nm, report_stops, candidate_stops,
       report_share, report_share / candidate_share AS lift,
       sum(report_share) OVER by_size AS cumulative_share
FROM listed JOIN eligible USING (adstrd_cd)
WINDOW by_size AS (ORDER BY report_stops DESC, adstrd_cd)
