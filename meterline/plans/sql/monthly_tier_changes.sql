-- Zones whose tier differs from their tier in the previous calendar month.
WITH demand AS (
    {zone_monthly_demand}
),
w AS (
    SELECT *, lag(month) OVER z AS prev_month, lag(demand_tier) OVER z AS previous_tier
    FROM demand WINDOW z AS (PARTITION BY location_id ORDER BY month)
)
SELECT location_id, month, previous_tier, demand_tier FROM w
WHERE prev_month = month - INTERVAL 1 MONTH AND previous_tier IS DISTINCT FROM demand_tier
