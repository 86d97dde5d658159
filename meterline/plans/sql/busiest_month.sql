-- The month with the most trips over all zones; the later month on ties.
WITH demand AS (
    {zone_monthly_demand}
)
SELECT month, CAST(sum(trip_count) AS BIGINT) AS total_trips
FROM demand GROUP BY month
ORDER BY total_trips DESC, month DESC
LIMIT 1
