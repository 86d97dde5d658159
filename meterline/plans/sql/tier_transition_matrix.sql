-- Month-to-month tier transitions of zones with rows in consecutive months.
WITH demand AS (
    {zone_monthly_demand}
),
w AS (
    SELECT *, lag(month) OVER z AS prev_month, lag(demand_tier) OVER z AS from_tier
    FROM demand WINDOW z AS (PARTITION BY location_id ORDER BY month)
)
SELECT from_tier, demand_tier AS to_tier, CAST(count(*) AS BIGINT) AS transitions FROM w
WHERE prev_month = month - INTERVAL 1 MONTH GROUP BY 1, 2
