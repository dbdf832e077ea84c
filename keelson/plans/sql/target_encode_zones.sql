-- Smoothed mean tip (m = 10) of month-01 card trips per pickup zone for every zone of month 04.
WITH r AS (SELECT PULocationID AS z, coalesce(tip_amount, 0.0) AS y FROM trips
           WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '01' AND payment_type = 1),
g AS (SELECT avg(y) AS g FROM r),
per AS (SELECT z, count(*) AS n, sum(y) AS s FROM r GROUP BY z),
c AS (SELECT DISTINCT PULocationID AS z FROM trips
      WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04' AND PULocationID IS NOT NULL)
SELECT c.z AS zone_id, CAST(coalesce(per.n, 0) AS BIGINT) AS n_ref,
       CASE WHEN per.n IS NULL THEN g.g ELSE (per.s + 10 * g.g) / (per.n + 10) END AS encoding
FROM c LEFT JOIN per ON c.z = per.z, g ORDER BY 1
