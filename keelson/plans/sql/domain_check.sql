-- Non-null values of month 04 outside the allowed code sets: count, share of all rows, distinct non-null values.
WITH s AS (SELECT * FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04'),
n AS (SELECT count(*) AS rows FROM s)
SELECT 'store_and_fwd_flag' AS "column",
       CAST(count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) AS BIGINT) AS bad_count,
       coalesce(count(*) FILTER (WHERE store_and_fwd_flag NOT IN ('Y', 'N')) / nullif(any_value(n.rows), 0), 0.0) AS bad_frac,
       CAST(count(DISTINCT store_and_fwd_flag) AS BIGINT) AS n_unique FROM s, n
UNION ALL
SELECT 'payment_type', CAST(count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT),
       coalesce(count(*) FILTER (WHERE payment_type NOT IN (1, 2, 3, 4, 5, 6)) / nullif(any_value(n.rows), 0), 0.0),
       CAST(count(DISTINCT payment_type) AS BIGINT) FROM s, n
UNION ALL
SELECT 'trip_type', CAST(count(*) FILTER (WHERE trip_type NOT IN (1, 2)) AS BIGINT),
       coalesce(count(*) FILTER (WHERE trip_type NOT IN (1, 2)) / nullif(any_value(n.rows), 0), 0.0),
       CAST(count(DISTINCT trip_type) AS BIGINT) FROM s, n
UNION ALL
SELECT 'RatecodeID', CAST(count(*) FILTER (WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6)) AS BIGINT),
       coalesce(count(*) FILTER (WHERE RatecodeID NOT IN (1, 2, 3, 4, 5, 6)) / nullif(any_value(n.rows), 0), 0.0),
       CAST(count(DISTINCT RatecodeID) AS BIGINT) FROM s, n
