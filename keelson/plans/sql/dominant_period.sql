-- Months of the most frequent pickup year (ties to the earlier year) with at least 1000 rides.
WITH m AS (SELECT year(lpep_pickup_datetime) AS y, month(lpep_pickup_datetime) AS mo, count(*) AS rides
           FROM trips WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2),
top AS (SELECT y FROM m GROUP BY y ORDER BY sum(rides) DESC, y ASC LIMIT 1)
SELECT CAST(y AS INTEGER) AS year, CAST(mo AS INTEGER) AS month, CAST(rides AS BIGINT) AS rides
FROM m WHERE y = (SELECT y FROM top) AND rides >= 1000 ORDER BY 1, 2
