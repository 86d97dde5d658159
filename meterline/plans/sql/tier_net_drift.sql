-- Zones counted by the tier of their earliest and latest stored version.
WITH z AS (
    SELECT location_id, arg_min(demand_tier, valid_from) AS first_tier, arg_max(demand_tier, valid_from) AS last_tier
    FROM tier_history GROUP BY 1
)
SELECT first_tier, last_tier, CAST(count(*) AS BIGINT) AS zones FROM z GROUP BY 1, 2
