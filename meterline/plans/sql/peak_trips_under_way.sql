-- Most trips under way at once per day, with the first moment of the peak.
WITH trips AS ({staged_trips}),
changes AS (
    SELECT pickup_datetime AS moment, 1 AS change FROM trips
    UNION ALL SELECT dropoff_datetime, -1 FROM trips
),
running AS (SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS n FROM changes GROUP BY moment),
days AS (SELECT CAST(pickup_datetime AS DATE) AS date_day, count(*) AS trips FROM trips GROUP BY 1),
moments AS (
    SELECT d.date_day, CAST(d.date_day AS TIMESTAMP) AS moment, coalesce(r.n, 0) AS n
    FROM days d ASOF LEFT JOIN running r ON CAST(d.date_day AS TIMESTAMP) >= r.moment
    UNION ALL SELECT CAST(moment AS DATE), moment, n FROM running
)
SELECT d.date_day, d.trips, CAST(max(m.n) AS BIGINT) AS peak_trips, arg_min(m.moment, (-m.n, m.moment)) AS peak_at
FROM days d JOIN moments m USING (date_day)
GROUP BY d.date_day, d.trips
