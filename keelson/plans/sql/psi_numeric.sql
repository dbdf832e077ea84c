-- Population Stability Index of the numeric trip columns, month 04 against month 01, on 10 reference-quantile bins.
WITH sides AS (
  SELECT CASE right(regexp_replace(source_file, '\.parquet$', ''), 2) WHEN '01' THEN 'ref' ELSE 'cur' END AS side, *
  FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) IN ('01', '04')),
long AS (
  SELECT side, feature, value FROM (
    UNPIVOT (SELECT side, CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
                    CAST(fare_amount AS DOUBLE) AS fare_amount, CAST(payment_type AS DOUBLE) AS payment_type,
                    CAST(RatecodeID AS DOUBLE) AS RatecodeID, CAST(PULocationID AS DOUBLE) AS PULocationID,
                    CAST(DOLocationID AS DOUBLE) AS DOLocationID, CAST(tip_amount AS DOUBLE) AS tip_amount,
                    CAST(total_amount AS DOUBLE) AS total_amount FROM sides)
    ON COLUMNS(* EXCLUDE (side)) INTO NAME feature VALUE value)
  WHERE value IS NOT NULL AND isfinite(value)),
q AS (
  SELECT feature, quantile_cont(value, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e
  FROM long WHERE side = 'ref' GROUP BY feature),
rep AS (
  SELECT feature, list_reduce(e[2:], lambda acc, x: list_append(acc, CASE WHEN x <= acc[-1] THEN acc[-1] + 1e-9 ELSE x END), [e[1]]) AS r
  FROM q),
binned AS (
  SELECT l.feature, l.side, len(list_filter(rep.r[2:10], lambda t: t <= l.value)) AS bin
  FROM long l JOIN rep USING (feature)),
grid AS (SELECT feature, unnest(range(0, 10)) AS bin FROM rep),
cells AS (
  SELECT g.feature, g.bin,
         count(b.side) FILTER (WHERE b.side = 'ref') AS rc, count(b.side) FILTER (WHERE b.side = 'cur') AS cc
  FROM grid g LEFT JOIN binned b ON g.feature = b.feature AND g.bin = b.bin GROUP BY g.feature, g.bin),
tot AS (SELECT feature, count(*) FILTER (WHERE side = 'ref') AS n_ref, count(*) FILTER (WHERE side = 'cur') AS n_cur
        FROM long GROUP BY feature),
clip AS (
  SELECT c.feature, c.bin, t.n_ref, t.n_cur,
         least(greatest(coalesce(c.rc / nullif(t.n_ref, 0), 0.0), 1e-6), 1.0) AS p,
         least(greatest(coalesce(c.cc / nullif(t.n_cur, 0), 0.0), 1e-6), 1.0) AS q
  FROM cells c JOIN tot t USING (feature)),
norm AS (
  SELECT feature, n_ref, n_cur, p / sum(p) OVER (PARTITION BY feature) AS p, q / sum(q) OVER (PARTITION BY feature) AS q
  FROM clip)
SELECT feature, CAST(any_value(n_ref) AS BIGINT) AS n_ref, CAST(any_value(n_cur) AS BIGINT) AS n_cur,
       CASE WHEN any_value(n_ref) >= 50 AND any_value(n_cur) >= 50 THEN sum((q - p) * ln(q / p)) END AS psi
FROM norm GROUP BY feature ORDER BY feature
