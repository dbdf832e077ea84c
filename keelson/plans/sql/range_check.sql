-- Share of non-null values of month 04 outside inclusive bounds, with min and max, per bounded column.
WITH s AS (
  SELECT *, date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 60000000.0 AS duration_min
  FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '04'),
b(col, lo, hi, ord) AS (VALUES ('trip_distance', 0.0, 200.0, 0), ('fare_amount', 0.0, 500.0, 1),
  ('tip_amount', 0.0, 200.0, 2), ('tolls_amount', 0.0, 200.0, 3), ('total_amount', 0.0, 1000.0, 4),
  ('passenger_count', 0.0, 10.0, 5), ('duration_min', 0.0, 360.0, 6)),
l AS (UNPIVOT (SELECT CAST(trip_distance AS DOUBLE) AS trip_distance, CAST(fare_amount AS DOUBLE) AS fare_amount,
                      CAST(tip_amount AS DOUBLE) AS tip_amount, CAST(tolls_amount AS DOUBLE) AS tolls_amount,
                      CAST(total_amount AS DOUBLE) AS total_amount, CAST(passenger_count AS DOUBLE) AS passenger_count,
                      CAST(duration_min AS DOUBLE) AS duration_min FROM s)
      ON COLUMNS(*) INTO NAME col VALUE v)
SELECT b.col AS "column", b.lo, b.hi, CAST(count(l.v) AS BIGINT) AS n_valid,
       CAST(count(l.v) FILTER (WHERE l.v < b.lo OR l.v > b.hi) AS BIGINT) AS bad,
       CASE WHEN count(l.v) > 0 THEN count(l.v) FILTER (WHERE l.v < b.lo OR l.v > b.hi) / count(l.v) ELSE 1.0 END AS bad_frac,
       min(l.v) AS min, max(l.v) AS max
FROM b LEFT JOIN l ON l.col = b.col GROUP BY b.col, b.lo, b.hi, b.ord ORDER BY b.ord
