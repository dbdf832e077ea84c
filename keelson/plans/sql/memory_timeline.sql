-- Running allocated bytes per run and rank: events, final level, peak, first peak time, bytes allocated in forward and backward.
WITH m AS (SELECT *, row_number() OVER () AS mid FROM (SELECT DISTINCT * FROM spans WHERE name = '[memory]' AND bytes IS NOT NULL)),
t AS (SELECT run_id, rank, ts_us, sum(bytes) AS delta, count(*) AS n FROM m GROUP BY 1, 2, 3),
lv AS (SELECT *, sum(delta) OVER (PARTITION BY run_id, rank ORDER BY ts_us) AS level FROM t),
agg AS (SELECT run_id, rank, CAST(sum(n) AS BIGINT) AS events, CAST(arg_max(level, ts_us) AS BIGINT) AS final_bytes,
               CAST(greatest(max(level), 0) AS BIGINT) AS peak_bytes,
               CASE WHEN max(level) > 0 THEN CAST(arg_min(ts_us, (-level, ts_us)) AS BIGINT) END AS peak_ts_us
        FROM lv GROUP BY run_id, rank),
ph AS (SELECT DISTINCT run_id, rank, name, ts_us AS s, ts_us + dur_us AS e FROM spans
       WHERE ph = 'X' AND dur_us >= 0 AND name IN ('forward', 'backward')),
inside AS (SELECT m.mid, m.run_id, m.rank, ph.name, m.bytes FROM m
           JOIN ph ON ph.run_id = m.run_id AND ph.rank = m.rank AND m.ts_us >= ph.s AND m.ts_us < ph.e
           WHERE m.bytes > 0),
al AS (SELECT run_id, rank, sum(bytes) FILTER (WHERE name = 'forward') AS f, sum(bytes) FILTER (WHERE name = 'backward') AS b
       FROM (SELECT DISTINCT mid, run_id, rank, name, bytes FROM inside) GROUP BY run_id, rank)
SELECT agg.*, CAST(coalesce(al.f, 0) AS BIGINT) AS alloc_forward, CAST(coalesce(al.b, 0) AS BIGINT) AS alloc_backward
FROM agg LEFT JOIN al USING (run_id, rank) ORDER BY 1, 2
