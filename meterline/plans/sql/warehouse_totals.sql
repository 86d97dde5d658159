-- Trip-fact rows (staged trips joined to the lookup as pickup and dropoff), first
-- and last pickup dates, zones tracked and versions of the stored history.
WITH staged AS (
    {staged_trips}
),
fact AS (
    SELECT s.pickup_datetime FROM staged s
    LEFT JOIN taxi_zones pu ON s.pickup_location_id = pu.LocationID
    LEFT JOIN taxi_zones dz ON s.dropoff_location_id = dz.LocationID
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fact) AS trips,
       (SELECT CAST(min(pickup_datetime) AS DATE) FROM fact) AS first_pickup_date,
       (SELECT CAST(max(pickup_datetime) AS DATE) FROM fact) AS last_pickup_date,
       (SELECT CAST(count(DISTINCT location_id) AS BIGINT) FROM tier_history) AS zones_tracked,
       (SELECT CAST(count(*) AS BIGINT) FROM tier_history) AS versions
