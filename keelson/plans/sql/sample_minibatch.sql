-- 128 draws with replacement: index = md5 draw of '0:0:i' modulo n into points ordered by id; 4 shards of 32.
WITH p AS (SELECT point_id, row_number() OVER (ORDER BY point_id) - 1 AS idx, count(*) OVER () AS n FROM points),
d AS (SELECT CAST(i AS INTEGER) AS draw, ('0x' || substr(md5('0:0:' || i), 1, 8))::UBIGINT AS h FROM range(0, 128) t(i))
SELECT d.draw, CAST(d.draw // 32 AS INTEGER) AS shard, p.point_id FROM d JOIN p ON p.idx = d.h % p.n ORDER BY d.draw
