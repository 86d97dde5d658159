-- Lookup zone ids and demand months with no demand row.
WITH demand AS (
    {zone_monthly_demand}
)
SELECT z.location_id, m.month
FROM (SELECT DISTINCT LocationID AS location_id FROM taxi_zones) z
CROSS JOIN (SELECT DISTINCT month FROM demand) m
WHERE NOT EXISTS (SELECT 1 FROM demand d WHERE d.location_id = z.location_id AND d.month = m.month)
