-- Staged charge and reversal trips sharing the other key columns and |total|.
WITH staged AS (
    {staged_trips}
),
g AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           fare_amount, abs(total_amount) AS abs_total,
           max(trip_id) FILTER (WHERE total_amount > 0) AS charge_trip_id,
           max(trip_id) FILTER (WHERE total_amount < 0) AS reversal_trip_id
    FROM staged GROUP BY 1, 2, 3, 4, 5, 6, 7
)
SELECT * FROM g WHERE charge_trip_id IS NOT NULL AND reversal_trip_id IS NOT NULL
