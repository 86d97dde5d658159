-- Staged trips: valid raw rows of both layouts, keyed by the MD5 trip key and
-- reduced to one row per key. Where rows sharing a key differ, which one stays
-- is arbitrary, so comparisons use the key set and the key columns.
WITH raw AS (
    SELECT CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
           CAST(RatecodeID AS BIGINT) AS RatecodeID, PULocationID, DOLocationID, payment_type,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
           total_amount, congestion_surcharge, source_file
    FROM trip_records
    UNION ALL
    SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
           CAST(passenger_count AS BIGINT), trip_distance, CAST(RatecodeID AS BIGINT),
           PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, CAST(NULL AS DOUBLE), source_file
    FROM trip_records_legacy
),
valid AS (
    SELECT * FROM raw
    WHERE fare_amount >= 0
      AND trip_distance > 0
      AND tpep_dropoff_datetime > tpep_pickup_datetime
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
             coalesce(CAST(total_amount AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_id,
           *
    FROM valid
)
SELECT trip_id, VendorID AS vendor_id, tpep_pickup_datetime AS pickup_datetime,
       tpep_dropoff_datetime AS dropoff_datetime, PULocationID AS pickup_location_id,
       DOLocationID AS dropoff_location_id, passenger_count, trip_distance,
       RatecodeID AS rate_code_id, payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, congestion_surcharge, total_amount
FROM keyed
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY trip_id) = 1
