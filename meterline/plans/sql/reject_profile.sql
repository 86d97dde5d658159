-- Raw rows failing each validity rule (tested alone) and their share of all rows.
WITH raw AS (
    {raw_trips}
),
flags AS (
    SELECT
        fare_amount IS NULL OR fare_amount < 0 AS fare,
        trip_distance IS NULL OR trip_distance <= 0 AS distance,
        tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
            OR tpep_dropoff_datetime <= tpep_pickup_datetime AS time_order,
        coalesce(tpep_pickup_datetime < TIMESTAMP '2009-01-01 00:00:00'
            OR tpep_pickup_datetime > TIMESTAMP '2025-01-01 00:00:00', false) AS date_bounds,
        coalesce(regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1) = ''
            OR strftime(tpep_pickup_datetime, '%Y-%m')
               <> regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1), true) AS file_month
    FROM raw
),
counts AS (
    SELECT count(*) AS n,
           count(*) FILTER (WHERE fare) AS fare,
           count(*) FILTER (WHERE distance) AS distance,
           count(*) FILTER (WHERE time_order) AS time_order,
           count(*) FILTER (WHERE date_bounds) AS date_bounds,
           count(*) FILTER (WHERE file_month) AS file_month,
           count(*) FILTER (WHERE fare OR distance OR time_order OR date_bounds OR file_month) AS any_rule
    FROM flags
)
SELECT rule, CAST(rows_failed AS BIGINT) AS rows_failed, rows_failed / n AS share
FROM counts,
     (VALUES ('fare'), ('distance'), ('time_order'), ('date_bounds'), ('file_month'), ('any')) r(rule),
     LATERAL (SELECT CASE rule WHEN 'fare' THEN fare WHEN 'distance' THEN distance
                  WHEN 'time_order' THEN time_order WHEN 'date_bounds' THEN date_bounds
                  WHEN 'file_month' THEN file_month ELSE any_rule END AS rows_failed)
