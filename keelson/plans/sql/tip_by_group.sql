-- Tip size, mean, median and zero, positive and missing shares per payment type in month 01.
SELECT payment_type, CAST(count(*) AS BIGINT) AS size, avg(tip_amount) AS mean_tip,
       quantile_cont(tip_amount, 0.5) AS median_tip,
       count(*) FILTER (WHERE tip_amount = 0 OR tip_amount IS NULL) / count(*) AS zero_share,
       count(*) FILTER (WHERE tip_amount > 0) / count(*) AS positive_share,
       count(*) FILTER (WHERE tip_amount IS NULL) / count(*) AS missing_share
FROM trips
WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '01' AND payment_type IS NOT NULL
GROUP BY payment_type ORDER BY payment_type
