-- Monthly demand with zone and borough names; an unknown id gets NULL names, an
-- id listed twice in the lookup gives two rows.
WITH demand AS (
    {zone_monthly_demand}
)
SELECT d.month, z.Zone AS zone, z.Borough AS borough, d.trip_count, d.avg_fare,
       d.avg_trip_duration_minutes, d.demand_tier
FROM demand d LEFT JOIN taxi_zones z ON d.location_id = z.LocationID
ORDER BY d.month, d.trip_count DESC
