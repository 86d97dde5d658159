-- Each zone's demand row in the busiest month (the later month on ties).
WITH demand AS (
    {zone_monthly_demand}
),
top AS (
    SELECT month FROM demand GROUP BY month
    ORDER BY sum(trip_count) DESC, month DESC LIMIT 1
)
SELECT d.* FROM demand d JOIN top USING (month)
