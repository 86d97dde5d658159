-- Staged pickups per zone, weekday name and hour of day.
WITH staged AS (
    {staged_trips}
)
SELECT pickup_location_id, dayname(pickup_datetime) AS day_name,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, CAST(count(*) AS BIGINT) AS trips
FROM staged GROUP BY 1, 2, 3
