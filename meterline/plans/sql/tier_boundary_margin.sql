-- Distance of each monthly count from the neighbouring tiers of its month.
WITH demand AS (
    {zone_monthly_demand}
),
e AS (
    SELECT *,
           min(trip_count) FILTER (WHERE demand_tier = 'High') OVER m AS min_high,
           min(trip_count) FILTER (WHERE demand_tier = 'Medium') OVER m AS min_medium,
           max(trip_count) FILTER (WHERE demand_tier = 'Medium') OVER m AS max_medium,
           max(trip_count) FILTER (WHERE demand_tier = 'Low') OVER m AS max_low
    FROM demand WINDOW m AS (PARTITION BY month)
)
SELECT location_id, month, demand_tier, trip_count,
       CAST(CASE demand_tier WHEN 'Low' THEN min_medium - trip_count WHEN 'Medium' THEN min_high - trip_count END AS BIGINT) AS gap_up,
       CAST(CASE demand_tier WHEN 'High' THEN trip_count - max_medium WHEN 'Medium' THEN trip_count - max_low END AS BIGINT) AS gap_down
FROM e
