-- Count, mean, sample deviation, min, exact quantiles, max and max/min per numeric column of month 01.
WITH s AS (SELECT * EXCLUDE (trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ehail_fee, source_file)
           FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '01'),
l AS (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM s) ON COLUMNS(*) INTO NAME col VALUE v),
d AS (SELECT col, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS mn,
             quantile_cont(v, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS q, max(v) AS mx FROM l GROUP BY col)
SELECT col AS "column", CAST(n AS BIGINT) AS count, mean, std, mn AS min, q[1] AS p25, q[2] AS p50, q[3] AS p75,
       q[4] AS p90, q[5] AS p95, q[6] AS p99, mx AS max, CASE WHEN mn <> 0 THEN mx / mn END AS ratio
FROM d ORDER BY ratio DESC NULLS LAST, "column"
