-- Z-scores (population deviation; centred only when it is 0) of the point features as long rows.
WITH l AS (SELECT * FROM (SELECT point_id, y, x0, x1, x2, x3, x4, x5 FROM points)
           UNPIVOT INCLUDE NULLS (x FOR feature IN (x0, x1, x2, x3, x4, x5))),
s AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM l GROUP BY feature)
SELECT point_id, y, feature, CASE WHEN sd > 0 THEN (x - mu) / sd ELSE x - mu END AS z FROM l JOIN s USING (feature)
