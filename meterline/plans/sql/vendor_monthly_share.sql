-- Staged trips per pickup month and vendor, and their share of the month.
WITH staged AS (
    {staged_trips}
),
agg AS (
    SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month, vendor_id, count(*) AS trips
    FROM staged GROUP BY 1, 2
)
SELECT month, vendor_id, CAST(trips AS BIGINT) AS trips,
       trips / sum(trips) OVER (PARTITION BY month) AS share
FROM agg
