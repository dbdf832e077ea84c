-- Negatives per numeric column of month 04 (except trip_id) and their share of all rows, worst first.
WITH s AS (SELECT * EXCLUDE (trip_id, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, ehail_fee, source_file)
           FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04'),
l AS (UNPIVOT (SELECT COLUMNS(*)::DOUBLE FROM s) ON COLUMNS(*) INTO NAME col VALUE v),
n AS (SELECT count(*) AS rows FROM s),
c AS (SELECT col, count(*) FILTER (WHERE v < 0) AS negatives FROM l GROUP BY col)
SELECT col AS "column", CAST(negatives AS BIGINT) AS negatives, coalesce(negatives / nullif(n.rows, 0), 0.0) AS neg_frac
FROM c, n ORDER BY neg_frac DESC, "column" ASC
