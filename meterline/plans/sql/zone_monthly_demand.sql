-- Monthly demand per pickup zone: trips joined to the zone lookup as pickup and
-- dropoff (an id listed twice counts twice), exact means rounded half away from
-- zero with integer arithmetic, and ntile(3) terciles within each month.
WITH staged AS (
    {staged_trips}
),
enriched AS (
    SELECT s.pickup_location_id, s.fare_amount,
           date_diff('minute', s.pickup_datetime, s.dropoff_datetime) AS minutes,
           date_trunc('month', s.pickup_datetime) AS month
    FROM staged s
    LEFT JOIN taxi_zones pu ON s.pickup_location_id = pu.LocationID
    LEFT JOIN taxi_zones dz ON s.dropoff_location_id = dz.LocationID
),
agg AS (
    SELECT pickup_location_id AS location_id, CAST(month AS TIMESTAMP) AS month,
           count(*) AS n,
           sum(CAST(round(fare_amount * 100) AS HUGEINT)) AS fare_cents,
           count(fare_amount) AS fare_n,
           sum(CAST(minutes AS HUGEINT)) AS minutes_sum,
           count(minutes) AS minutes_n
    FROM enriched
    GROUP BY 1, 2
)
SELECT location_id, month, CAST(n AS BIGINT) AS trip_count,
       sign(fare_cents) * ((2 * abs(fare_cents) + fare_n) // (2 * fare_n)) / 100.0 AS avg_fare,
       sign(minutes_sum) * ((20 * abs(minutes_sum) + minutes_n) // (2 * minutes_n)) / 10.0
           AS avg_trip_duration_minutes,
       CASE ntile(3) OVER (PARTITION BY month ORDER BY n, location_id NULLS FIRST)
           WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS demand_tier
FROM agg
