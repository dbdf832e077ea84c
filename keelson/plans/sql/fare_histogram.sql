-- 60 equal-width bins of month-01 fares clipped to [0, 99.5th percentile]; the last bin holds the maximum.
WITH x AS (SELECT fare_amount AS x FROM trips
           WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '01' AND fare_amount IS NOT NULL),
cap AS (SELECT quantile_cont(x, 0.995) AS cap FROM x),
v AS (SELECT least(greatest(x, 0.0), cap) AS v FROM x, cap),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / ((hi - lo) / 60.0)), 59) END AS bin FROM v, r),
g AS (SELECT unnest(range(0, 60)) AS bin)
SELECT CAST(g.bin AS INTEGER) AS bin, lo + g.bin * ((hi - lo) / 60.0) AS bin_lo, lo + (g.bin + 1) * ((hi - lo) / 60.0) AS bin_hi,
       CAST((SELECT count(*) FROM b WHERE b.bin = g.bin) AS BIGINT) AS count
FROM g, r ORDER BY bin
