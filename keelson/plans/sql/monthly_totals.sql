-- Trips with a pickup time, total paid and mean fare per monthly slice.
SELECT right(regexp_replace(source_file, '\.parquet$', ''), 2) AS slice,
       CAST(count(lpep_pickup_datetime) AS BIGINT) AS trips,
       coalesce(sum(total_amount), 0.0) AS total_paid,
       avg(fare_amount) AS mean_fare
FROM trips
GROUP BY 1
ORDER BY 1
