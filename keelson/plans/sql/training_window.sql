-- Rows of the two slices ending at month 04.
SELECT trip_id, right(regexp_replace(source_file, '\.parquet$', ''), 2) AS slice FROM trips
WHERE TRY_CAST(right(regexp_replace(source_file, '\.parquet$', ''), 2) AS INTEGER) > 2
  AND TRY_CAST(right(regexp_replace(source_file, '\.parquet$', ''), 2) AS INTEGER) <= 4
