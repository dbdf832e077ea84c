-- Values of month 04 never seen in month 01, per coded column, with rows and share of month-04 rows.
WITH s AS (
  SELECT right(regexp_replace(source_file, '\.parquet$', ''), 2) AS side,
         CASE WHEN payment_type = floor(payment_type) THEN CAST(CAST(payment_type AS BIGINT) AS VARCHAR) ELSE CAST(payment_type AS VARCHAR) END AS payment_type,
         CASE WHEN RatecodeID = floor(RatecodeID) THEN CAST(CAST(RatecodeID AS BIGINT) AS VARCHAR) ELSE CAST(RatecodeID AS VARCHAR) END AS RatecodeID,
         CASE WHEN trip_type = floor(trip_type) THEN CAST(CAST(trip_type AS BIGINT) AS VARCHAR) ELSE CAST(trip_type AS VARCHAR) END AS trip_type,
         store_and_fwd_flag, CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID
  FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) IN ('01', '04')),
l AS (UNPIVOT s ON payment_type, RatecodeID, trip_type, store_and_fwd_flag, PULocationID, DOLocationID INTO NAME col VALUE v),
cnt AS (SELECT col, v, count(*) FILTER (WHERE side = '01') AS rc, count(*) FILTER (WHERE side = '04') AS cc FROM l GROUP BY col, v),
n AS (SELECT count(*) AS n FROM s WHERE side = '04')
SELECT col AS "column", v AS value, CAST(cc AS BIGINT) AS rows, cc / n.n AS row_share
FROM cnt, n WHERE rc = 0 AND cc > 0 ORDER BY 1, 2
