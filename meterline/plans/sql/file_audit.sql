-- Per source file seen in the drops or the landing log: rows, valid rows,
-- claimed month, pickup range, first landing and number of landings.
WITH raw AS (
    {raw_trips}
),
per_file AS (
    SELECT source_file, count(*) AS rows,
           count(*) FILTER (WHERE fare_amount >= 0 AND trip_distance > 0
               AND tpep_dropoff_datetime > tpep_pickup_datetime
               AND tpep_pickup_datetime >= TIMESTAMP '2009-01-01 00:00:00'
               AND tpep_pickup_datetime <= TIMESTAMP '2025-01-01 00:00:00'
               AND regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1) <> ''
               AND strftime(tpep_pickup_datetime, '%Y-%m')
                   = regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1)) AS valid_rows,
           min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
    FROM raw GROUP BY 1
),
landed AS (
    SELECT source_file, min(delivered_at) AS first_delivered_at, count(*) AS deliveries
    FROM file_deliveries GROUP BY 1
)
SELECT coalesce(p.source_file, l.source_file) AS source_file,
       CAST(coalesce(p.rows, 0) AS BIGINT) AS rows, CAST(coalesce(p.valid_rows, 0) AS BIGINT) AS valid_rows,
       regexp_extract(coalesce(p.source_file, l.source_file), 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1) AS file_month,
       p.min_pickup, p.max_pickup, l.first_delivered_at, CAST(coalesce(l.deliveries, 0) AS BIGINT) AS deliveries
FROM per_file p FULL JOIN landed l ON p.source_file = l.source_file
