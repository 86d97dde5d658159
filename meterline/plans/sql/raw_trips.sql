-- Raw rows of both layouts aligned by name, in the canonical raw layout.
SELECT CAST(VendorID AS INTEGER) AS VendorID, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       CAST(RatecodeID AS BIGINT) AS RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
       total_amount, congestion_surcharge, Airport_fee, source_file
FROM trip_records
UNION ALL
SELECT CAST(VendorID AS INTEGER), tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT), trip_distance, CAST(RatecodeID AS BIGINT), store_and_fwd_flag,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, CAST(NULL AS DOUBLE), airport_fee, source_file
FROM trip_records_legacy
