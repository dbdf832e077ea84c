WITH once AS (SELECT *, count(*) OVER (PARTITION BY trip_id) AS copies FROM trips QUALIFY row_number() OVER (PARTITION BY trip_id) = 1),
top AS (SELECT year(lpep_pickup_datetime) AS y FROM once GROUP BY y ORDER BY count(*) DESC, y LIMIT 1),
rules AS (
  SELECT *, epoch_us(lpep_dropoff_datetime) - epoch_us(lpep_pickup_datetime) AS us FROM once)
SELECT trip_id, source_file, copies, strftime(lpep_pickup_datetime, '%Y-%m') AS pickup_month, list_filter([
  CASE WHEN trip_distance < 0 OR trip_distance > 200 OR fare_amount < 0 OR fare_amount > 500 OR tip_amount < 0 OR tip_amount > 200
    OR tolls_amount < 0 OR tolls_amount > 200 OR total_amount < 0 OR total_amount > 1000 OR passenger_count < 0 OR passenger_count > 10
    OR us < 0 OR us > 21600000000 THEN 'impossible_values' END,
  CASE WHEN us IS NULL OR us < 0 THEN 'invalid_datetimes' END,
  CASE WHEN year(lpep_pickup_datetime) <> (SELECT y FROM top) THEN 'wrong_year' END], lambda x: x IS NOT NULL) AS reasons
FROM rules
