-- Trips and exact mean fare (half away from zero, 2 places) per pickup zone,
-- dropoff zone and pickup month of staged trips.
WITH staged AS (
    {staged_trips}
),
agg AS (
    SELECT pickup_location_id, dropoff_location_id,
           CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month,
           count(*) AS trips,
           sum(CAST(round(fare_amount * 100) AS HUGEINT)) AS cents,
           count(fare_amount) AS n
    FROM staged GROUP BY 1, 2, 3
)
SELECT pickup_location_id, dropoff_location_id, month, CAST(trips AS BIGINT) AS trips,
       sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100.0 AS avg_fare
FROM agg
