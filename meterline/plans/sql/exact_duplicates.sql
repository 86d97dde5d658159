-- Raw rows identical in every column (NULLs equal) with their number of copies.
WITH raw AS (
    {raw_trips}
)
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM raw GROUP BY ALL HAVING count(*) > 1
