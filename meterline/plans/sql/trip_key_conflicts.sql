-- Trip keys whose valid raw rows hold more than one distinct row.
WITH raw AS (
    {raw_trips}
),
valid AS (
    SELECT * FROM raw
    WHERE fare_amount >= 0 AND trip_distance > 0 AND tpep_dropoff_datetime > tpep_pickup_datetime
      AND tpep_pickup_datetime >= TIMESTAMP '2009-01-01 00:00:00'
      AND tpep_pickup_datetime <= TIMESTAMP '2025-01-01 00:00:00'
      AND regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1) <> ''
      AND strftime(tpep_pickup_datetime, '%Y-%m')
          = regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1)
),
keyed AS (
    SELECT md5(concat_ws('-',
             coalesce(CAST(VendorID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
             coalesce(strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
             coalesce(strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
             coalesce(CAST(PULocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
             coalesce(CAST(DOLocationID AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
             coalesce(CAST(fare_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
             coalesce(CAST(total_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_id, *
    FROM valid
),
variants AS (SELECT *, count(*) AS n FROM keyed GROUP BY ALL)
SELECT trip_id, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM variants GROUP BY 1 HAVING count(*) > 1
