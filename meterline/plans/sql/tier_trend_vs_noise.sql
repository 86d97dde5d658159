-- Up and down moves between consecutive stored versions of each zone.
WITH r AS (
    SELECT location_id, valid_from,
           CASE demand_tier WHEN 'Low' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS rk
    FROM tier_history
),
s AS (
    SELECT location_id, rk - lag(rk) OVER (PARTITION BY location_id ORDER BY valid_from) AS step FROM r
),
c AS (
    SELECT location_id, count(*) FILTER (WHERE step > 0) AS ups, count(*) FILTER (WHERE step < 0) AS downs
    FROM s GROUP BY 1
)
SELECT location_id,
       CASE WHEN ups = 0 AND downs = 0 THEN 'stable' WHEN downs = 0 THEN 'rising'
            WHEN ups = 0 THEN 'falling' ELSE 'oscillating' END AS label,
       CAST(ups AS BIGINT) AS ups, CAST(downs AS BIGINT) AS downs
FROM c
