-- Fold = rank within the class by (md5 draw, point_id) modulo 3.
WITH d AS (SELECT point_id, y, ('0x' || substr(md5('0:fold:' || point_id), 1, 8))::UBIGINT AS draw FROM points)
SELECT point_id, y, CAST((row_number() OVER (PARTITION BY y ORDER BY draw, point_id) - 1) % 3 AS INTEGER) AS fold FROM d
