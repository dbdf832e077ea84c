-- Index of each month-04 pickup zone in the ascending vocabulary of month-01 zones; unseen zones get the vocabulary size.
WITH v AS (SELECT PULocationID AS z, CAST(row_number() OVER (ORDER BY PULocationID) - 1 AS INTEGER) AS idx
           FROM (SELECT DISTINCT PULocationID FROM trips
                 WHERE right(regexp_replace(source_file, '\.parquet$', ''), 2) = '01' AND PULocationID IS NOT NULL)),
n AS (SELECT CAST(count(*) AS INTEGER) AS vocab_size FROM v)
SELECT t.trip_id, t.PULocationID AS zone_id, coalesce(v.idx, n.vocab_size) AS index, n.vocab_size
FROM trips t LEFT JOIN v ON t.PULocationID = v.z, n
WHERE right(regexp_replace(t.source_file, '\.parquet$', ''), 2) = '04'
