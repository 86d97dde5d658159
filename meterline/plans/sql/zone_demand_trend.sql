-- Mann-Kendall trend test over each zone's monthly trip counts, months without trips included.
WITH demand AS ({zone_monthly_demand}),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM demand
),
counts AS (
    SELECT z.location_id, m.month, coalesce(d.trip_count, 0) AS trips
    FROM (SELECT DISTINCT location_id FROM demand WHERE location_id IS NOT NULL) z
    CROSS JOIN months m
    LEFT JOIN demand d ON d.location_id = z.location_id AND d.month = m.month
),
scores AS (
    SELECT a.location_id, sum(sign(b.trips - a.trips)) AS score
    FROM counts a JOIN counts b ON a.location_id = b.location_id AND a.month < b.month
    GROUP BY 1
),
ties AS (
    SELECT location_id, sum(t * (t - 1) * (2 * t + 5)) AS tied, sum(t) AS n
    FROM (SELECT location_id, trips, count(*) AS t FROM counts GROUP BY 1, 2) GROUP BY 1
),
tests AS (
    SELECT t.location_id, t.n, coalesce(score, 0) AS score,
        CASE WHEN coalesce(score, 0) = 0 THEN 0.0
             ELSE (score - sign(score)) / sqrt((n * (n - 1) * (2 * n + 5) - tied) / 18.0) END AS z
    FROM ties t LEFT JOIN scores USING (location_id)
)
SELECT location_id, CAST(n AS BIGINT) AS months, CAST(score AS BIGINT) AS score, z,
    CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM tests
