-- Gross charges, reversals and net per pickup month, summed exactly in cents.
WITH staged AS (
    {staged_trips}
),
agg AS (
    SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS month,
           count(*) AS trips,
           coalesce(sum(CAST(round(total_amount * 100) AS HUGEINT)) FILTER (WHERE total_amount > 0), 0) AS gross,
           coalesce(sum(CAST(round(total_amount * 100) AS HUGEINT)) FILTER (WHERE total_amount < 0), 0) AS reversals
    FROM staged GROUP BY 1
)
SELECT month, CAST(trips AS BIGINT) AS trips, gross / 100.0 AS gross, reversals / 100.0 AS reversals,
       (gross + reversals) / 100.0 AS net
FROM agg
