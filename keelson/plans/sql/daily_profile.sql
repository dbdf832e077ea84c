-- Per slice and pickup date: trips, mean fare and passengers, card and cash shares of all rows.
SELECT right(regexp_replace(source_file, '\.parquet$', ''), 2) AS slice, CAST(lpep_pickup_datetime AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS trips, avg(fare_amount) AS mean_fare, avg(passenger_count) AS mean_passengers,
       count(*) FILTER (WHERE payment_type = 1) / count(*) AS card_share,
       count(*) FILTER (WHERE payment_type = 2) / count(*) AS cash_share
FROM trips GROUP BY 1, 2 ORDER BY 1, 2
