-- Each zone's open version of the stored history with zone and borough names.
SELECT h.location_id, z.Zone AS zone, z.Borough AS borough, h.demand_tier, h.month, h.trip_count, h.valid_from
FROM tier_history h LEFT JOIN taxi_zones z ON h.location_id = z.LocationID
WHERE h.valid_to IS NULL
