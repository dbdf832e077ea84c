-- Count and share of each non-null payment type per monthly slice.
WITH c AS (
  SELECT right(regexp_replace(source_file, '\.parquet$', ''), 2) AS slice, payment_type AS value,
         CAST(count(*) AS BIGINT) AS count
  FROM trips WHERE payment_type IS NOT NULL GROUP BY 1, 2)
SELECT slice, value, count, count / sum(count) OVER (PARTITION BY slice) AS share
FROM c ORDER BY slice, value
