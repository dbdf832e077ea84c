-- Per class: first round(0.2 n) by draw are test, next round(0.25 m) valid, rest train (halves up).
WITH d AS (SELECT point_id, y, ('0x' || substr(md5('0:stratify:' || point_id), 1, 8))::UBIGINT AS draw FROM points),
r AS (SELECT point_id, y, row_number() OVER (PARTITION BY y ORDER BY draw, point_id) - 1 AS rn,
             count(*) OVER (PARTITION BY y) AS n FROM d),
k AS (SELECT *, floor(0.2 * n + 0.5) AS t FROM r)
SELECT point_id, y, CASE WHEN rn < t THEN 'test' WHEN rn < t + floor(0.25 * (n - t) + 0.5) THEN 'valid' ELSE 'train' END AS split
FROM k
