-- Raw rows whose pickup month differs from the month their file names.
WITH raw AS (
    {raw_trips}
)
SELECT source_file,
       regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1) AS file_month,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
       CAST(count(*) AS BIGINT) AS rows
FROM raw
WHERE tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m')
      <> regexp_extract(source_file, 'yellow_tripdata_(\d{4}-\d{2})\.parquet', 1)
GROUP BY 1, 2, 3
