WITH card AS (
  SELECT CASE WHEN source_file LIKE '%01.parquet' THEN 'reference' ELSE 'batch' END AS side, *, coalesce(tip_amount, 0) AS label
  FROM trips WHERE payment_type = 1 AND (source_file LIKE '%-01.parquet' OR source_file LIKE '%-04.parquet')),
fitted AS (
  SELECT quantile_cont(trip_distance, 0.995) AS cap, quantile_cont(passenger_count, 0.5) AS passengers, avg(label) AS tip
  FROM card WHERE side = 'reference'),
pickup AS (
  SELECT PULocationID, (sum(label) + 10 * any_value(tip)) / (count(*) + 10) AS tip FROM card, fitted WHERE side = 'reference' GROUP BY ALL),
dropoff AS (
  SELECT DOLocationID, (sum(label) + 10 * any_value(tip)) / (count(*) + 10) AS tip FROM card, fitted WHERE side = 'reference' GROUP BY ALL)
SELECT side, trip_id, month(lpep_pickup_datetime), isodow(lpep_pickup_datetime) - 1, hour(lpep_pickup_datetime),
  coalesce(pickup.tip, fitted.tip), coalesce(dropoff.tip, fitted.tip), ln(1 + least(greatest(trip_distance, 0), cap)),
  coalesce(passenger_count, passengers), label
FROM card CROSS JOIN fitted LEFT JOIN pickup USING (PULocationID) LEFT JOIN dropoff USING (DOLocationID)
