SELECT scenario_id,
       if(total > 0, pop / total, 0.333e0) AS w_pop,
       if(total > 0, riders / total, 0.333e0) AS w_on,
       if(total > 0, dist / total, 0.333e0) AS w_dist,
       round(100 * w_pop, 1) AS pct_pop,
       round(100 * w_on, 1) AS pct_on,
       round(100 * w_dist, 1) AS pct_dist
FROM (
    SELECT scenario_id,
           coalesce(raw_w_pop, 0.3e0) AS pop,
           coalesce(raw_w_on, 0.4e0) AS riders,
           coalesce(raw_w_dist, 0.3e0) AS dist,
           pop + riders + dist AS total
    FROM weight_scenarios
)
