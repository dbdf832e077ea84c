-- Jensen-Shannon divergence of the coded columns between months 01 and 04 (shares clipped to [1e-8, 1], renormalised).
WITH s AS (
  SELECT right(regexp_replace(source_file, '\.parquet$', ''), 2) AS side, store_and_fwd_flag,
         CAST(payment_type AS VARCHAR) AS payment_type, CAST(RatecodeID AS VARCHAR) AS RatecodeID,
         CAST(trip_type AS VARCHAR) AS trip_type
  FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) IN ('01', '04')),
l AS (UNPIVOT s ON store_and_fwd_flag, payment_type, RatecodeID, trip_type INTO NAME feature VALUE v),
c AS (SELECT feature, v, count(*) FILTER (WHERE side = '01') AS rc, count(*) FILTER (WHERE side = '04') AS cc
      FROM l GROUP BY feature, v),
p AS (SELECT feature, v,
             least(greatest(coalesce(rc / nullif(sum(rc) OVER (PARTITION BY feature), 0), 0.0), 1e-8), 1.0) AS p,
             least(greatest(coalesce(cc / nullif(sum(cc) OVER (PARTITION BY feature), 0), 0.0), 1e-8), 1.0) AS q
      FROM c),
n AS (SELECT feature, p / sum(p) OVER (PARTITION BY feature) AS p, q / sum(q) OVER (PARTITION BY feature) AS q FROM p)
SELECT feature, CAST(count(*) AS BIGINT) AS n_categories,
       sum(p * ln(p / ((p + q) / 2))) / 2 + sum(q * ln(q / ((p + q) / 2))) / 2 AS jsd
FROM n GROUP BY feature
