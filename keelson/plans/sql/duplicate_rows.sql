-- Rows of month 04 that repeat an earlier identical row (nulls equal), and their share.
WITH s AS (SELECT * FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04')
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) AS BIGINT) AS duplicate_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s))) / greatest(count(*), 1) AS duplicate_frac
FROM s
