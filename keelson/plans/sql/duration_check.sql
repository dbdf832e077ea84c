-- Shares of all rows of month 04 with negative, over-six-hour and missing durations.
WITH d AS (
  SELECT date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0 AS m
  FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04'),
n AS (SELECT count(*) AS rows,
             count(*) FILTER (WHERE m < 0) AS negative,
             count(*) FILTER (WHERE m > 360) AS over_6h,
             count(*) FILTER (WHERE m IS NULL) AS missing FROM d)
SELECT 'negative' AS "check", CAST(negative AS BIGINT) AS bad_count, coalesce(negative / nullif(rows, 0), 0.0) AS bad_frac FROM n
UNION ALL SELECT 'over_6h', CAST(over_6h AS BIGINT), coalesce(over_6h / nullif(rows, 0), 0.0) FROM n
UNION ALL SELECT 'missing', CAST(missing AS BIGINT), coalesce(missing / nullif(rows, 0), 0.0) FROM n
