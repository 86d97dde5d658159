-- Staged trips per side and zone id where the id has no row in the lookup.
WITH staged AS (
    {staged_trips}
)
SELECT 'pickup' AS side, pickup_location_id AS location_id, CAST(count(*) AS BIGINT) AS trips
FROM staged
WHERE pickup_location_id IS NOT NULL AND pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 2
UNION ALL
SELECT 'dropoff', dropoff_location_id, CAST(count(*) AS BIGINT)
FROM staged
WHERE dropoff_location_id IS NOT NULL AND dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones)
GROUP BY 2
