-- Month-01 rows are train, month-04 rows test.
SELECT trip_id, CASE right(regexp_replace(source_file, '\.parquet$', ''), 2) WHEN '01' THEN 'train' ELSE 'test' END AS split
FROM trips WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) IN ('01', '04')
