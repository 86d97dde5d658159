-- Zones changed between consecutive months under two choices of checked columns.
WITH demand AS (
    {zone_monthly_demand}
),
months AS (SELECT DISTINCT month FROM demand),
pairs AS (
    SELECT c.month,
           c.demand_tier IS DISTINCT FROM p.demand_tier AS tier_changed,
           c.demand_tier IS DISTINCT FROM p.demand_tier OR c.trip_count IS DISTINCT FROM p.trip_count
               OR c.avg_fare IS DISTINCT FROM p.avg_fare AS any_changed
    FROM demand c JOIN demand p
      ON c.location_id IS NOT DISTINCT FROM p.location_id AND p.month = c.month - INTERVAL 1 MONTH
),
counts AS (
    SELECT m.month, count(pairs.month) AS compared,
           count(*) FILTER (WHERE tier_changed) AS tier_only,
           count(*) FILTER (WHERE any_changed) AS three
    FROM months m JOIN months prev ON prev.month = m.month - INTERVAL 1 MONTH
    LEFT JOIN pairs ON pairs.month = m.month
    GROUP BY 1
)
SELECT month, 'demand_tier' AS column_set, CAST(compared AS BIGINT) AS zones_compared, CAST(tier_only AS BIGINT) AS zones_changed FROM counts
UNION ALL
SELECT month, 'demand_tier,trip_count,avg_fare', CAST(compared AS BIGINT), CAST(three AS BIGINT) FROM counts
