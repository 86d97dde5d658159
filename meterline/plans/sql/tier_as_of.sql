-- The stored version in force for each zone at each month start of 2023 and at 2024-01-01.
WITH t AS (
    SELECT CAST(d AS TIMESTAMP) AS as_of
    FROM generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 MONTH) g(d)
)
SELECT t.as_of, h.location_id, h.demand_tier, h.scd_id
FROM t JOIN tier_history h ON h.valid_from <= t.as_of AND (h.valid_to IS NULL OR t.as_of < h.valid_to)
