-- uses: ridership_totals
SELECT *, CASE WHEN sum(boardings + alightings) OVER stop > 0
               THEN (boardings + alightings) / sum(boardings + alightings) OVER stop END AS share_of_day
FROM (
    SELECT stops_id, hour::INT AS hour_of_day,
           coalesce(sum(ons[hour + 1]), 0)::BIGINT AS boardings,
           coalesce(sum(offs[hour + 1]), 0)::BIGINT AS alightings
    FROM ridership_totals, range(24) AS hours(hour)
    WHERE stops_id IS NOT NULL
    GROUP BY ALL
)
WINDOW stop AS (PARTITION BY stops_id)
