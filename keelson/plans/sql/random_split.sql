-- The ceil(0.2 n) points smallest by (md5 draw, point_id) are test.
WITH d AS (SELECT point_id, ('0x' || substr(md5('0:split:' || point_id), 1, 8))::UBIGINT AS draw FROM points),
r AS (SELECT point_id, row_number() OVER (ORDER BY draw, point_id) AS rn, count(*) OVER () AS n FROM d)
SELECT point_id, CASE WHEN rn <= ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split FROM r
