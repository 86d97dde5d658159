-- Enriched trips (zone lookup joined as pickup and dropoff) per pickup borough
-- and month: trips, exact mean fare and mean duration in minute boundaries.
WITH staged AS (
    {staged_trips}
),
enriched AS (
    SELECT pu.Borough AS pickup_borough,
           CAST(date_trunc('month', s.pickup_datetime) AS TIMESTAMP) AS pickup_month,
           s.fare_amount, date_diff('minute', s.pickup_datetime, s.dropoff_datetime) AS minutes
    FROM staged s
    LEFT JOIN taxi_zones pu ON s.pickup_location_id = pu.LocationID
    LEFT JOIN taxi_zones dz ON s.dropoff_location_id = dz.LocationID
),
agg AS (
    SELECT pickup_borough, pickup_month, count(*) AS trips,
           sum(CAST(round(fare_amount * 100) AS HUGEINT)) AS cents, count(fare_amount) AS fare_n,
           sum(CAST(minutes AS HUGEINT)) AS minutes_sum, count(minutes) AS minutes_n
    FROM enriched GROUP BY 1, 2
)
SELECT pickup_borough, pickup_month, CAST(trips AS BIGINT) AS trips,
       sign(cents) * ((2 * abs(cents) + fare_n) // (2 * fare_n)) / 100.0 AS avg_fare,
       sign(minutes_sum) * ((20 * abs(minutes_sum) + minutes_n) // (2 * minutes_n)) / 10.0 AS avg_trip_duration_minutes
FROM agg
