-- Each zone's count against its count in the previous calendar month.
WITH demand AS (
    {zone_monthly_demand}
),
w AS (
    SELECT *, lag(month) OVER z AS prev_month, lag(trip_count) OVER z AS prev_count
    FROM demand WINDOW z AS (PARTITION BY location_id ORDER BY month)
),
p AS (
    SELECT location_id, month, trip_count,
           CASE WHEN prev_month = month - INTERVAL 1 MONTH THEN prev_count END AS previous_trip_count
    FROM w
)
SELECT location_id, month, trip_count, previous_trip_count,
       sign(trip_count - previous_trip_count)
           * ((2000 * abs(trip_count - previous_trip_count) + previous_trip_count) // (2 * previous_trip_count)) / 10.0
           AS growth_pct
FROM p
