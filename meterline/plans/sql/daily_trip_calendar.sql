-- Staged trips per day of the 2023-01-01 to 2025-12-30 calendar, 0 when none.
WITH staged AS (
    {staged_trips}
),
days AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2025-12-30', INTERVAL 1 DAY) t(d)
)
SELECT date_day, dayname(date_day) AS day_name, dayofweek(date_day) IN (0, 6) AS is_weekend,
       CAST(count(s.trip_id) AS BIGINT) AS trips
FROM days LEFT JOIN staged s ON CAST(s.pickup_datetime AS DATE) = days.date_day
GROUP BY 1, 2, 3
