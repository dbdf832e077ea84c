-- Per epoch 0 and 1: shuffle by draw into 2 equal shards of full 32-row batches.
WITH e AS (SELECT unnest([0, 1]) AS epoch),
d AS (SELECT epoch, point_id, ('0x' || substr(md5('0:' || epoch || ':' || point_id), 1, 8))::UBIGINT AS draw FROM points, e),
r AS (SELECT epoch, point_id, row_number() OVER (PARTITION BY epoch ORDER BY draw, point_id) - 1 AS r,
             count(*) OVER (PARTITION BY epoch) AS n FROM d)
SELECT CAST(epoch AS INTEGER) AS epoch, point_id, CAST(r % 2 AS INTEGER) AS shard, CAST((r // 2) // 32 AS INTEGER) AS batch,
       CAST(r // 2 AS INTEGER) AS position
FROM r WHERE r < 2 * (n // 2) AND (r // 2) // 32 < (n // 2) // 32
ORDER BY epoch, shard, position
