-- Zones with exactly one version against zones with more, and the stable share.
WITH per_zone AS (SELECT location_id, count(*) AS versions FROM tier_history GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS zones_tracked,
       CAST(count(*) FILTER (WHERE versions = 1) AS BIGINT) AS zones_stable,
       CAST(count(*) FILTER (WHERE versions > 1) AS BIGINT) AS zones_changed,
       (2000 * count(*) FILTER (WHERE versions = 1) + count(*)) // (2 * count(*)) / 10.0 AS pct_stable
FROM per_zone
