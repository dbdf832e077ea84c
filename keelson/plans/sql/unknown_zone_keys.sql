-- Share of non-null zone ids of month 04 absent from the zone lookup.
WITH s AS (SELECT * FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04'),
k AS (SELECT 'PULocationID' AS c, 0 AS ord, CAST(trunc(PULocationID) AS BIGINT) AS key FROM s
      UNION ALL SELECT 'DOLocationID', 1, CAST(trunc(DOLocationID) AS BIGINT) FROM s)
SELECT c AS "column", CAST(count(key) AS BIGINT) AS keys,
       CAST(count(key) FILTER (WHERE key NOT IN (SELECT LocationID FROM zones)) AS BIGINT) AS unknown,
       coalesce(count(key) FILTER (WHERE key NOT IN (SELECT LocationID FROM zones)) / nullif(count(key), 0), 0.0) AS unknown_frac
FROM k GROUP BY c, ord ORDER BY ord
