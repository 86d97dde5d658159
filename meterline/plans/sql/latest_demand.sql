-- Each zone's demand row in the latest month present.
WITH demand AS (
    {zone_monthly_demand}
)
SELECT * FROM demand WHERE month = (SELECT max(month) FROM demand)
