WITH x AS (
  SELECT *, ts_us + dur_us AS end_us FROM (SELECT DISTINCT * FROM spans) WHERE ph = 'X' AND dur_us >= 0),
kinds AS (
  SELECT run_id, rank, ts_us, end_us, 'step' AS kind FROM x WHERE stream = 'cpu:main' AND regexp_full_match(name, 'ProfilerStep#[0-9]+')
  UNION ALL SELECT run_id, rank, ts_us, end_us, 'compute' FROM x WHERE stream = 'gpu:7' AND cat = 'kernel'
  UNION ALL SELECT run_id, rank, ts_us, end_us, 'communication' FROM x WHERE name = 'nccl:all_reduce'
  UNION ALL SELECT run_id, rank, ts_us, end_us, 'input' FROM x WHERE stream = 'cpu:main' AND starts_with(name, 'enumerate(DataLoader)')),
points AS (
  SELECT run_id, rank, t, lead(t) OVER (PARTITION BY run_id, rank ORDER BY t) AS until
  FROM (SELECT run_id, rank, ts_us AS t FROM kinds UNION SELECT run_id, rank, end_us FROM kinds)),
pieces AS (
  SELECT p.run_id, p.rank, t, until - t AS n, bool_or(kind = 'step') AS step,
    CASE WHEN bool_or(kind = 'compute') THEN 'compute' WHEN bool_or(kind = 'communication') THEN 'communication'
      WHEN bool_or(kind = 'input') THEN 'input' ELSE 'other' END AS kind
  FROM points p JOIN kinds k ON p.run_id = k.run_id AND p.rank = k.rank AND k.ts_us <= t AND k.end_us > t
  WHERE until IS NOT NULL GROUP BY ALL),
totals AS (
  SELECT run_id, rank, sum(n)::BIGINT AS step_us, coalesce(sum(n) FILTER (kind = 'compute'), 0) AS a, coalesce(sum(n) FILTER (kind = 'communication'), 0) AS b,
    coalesce(sum(n) FILTER (kind = 'input'), 0) AS c, coalesce(sum(n) FILTER (kind = 'other'), 0) AS d
  FROM pieces WHERE step GROUP BY ALL),
lines AS (
  SELECT regexp_extract(log_file, '^(.*)/[^/]*$', 1) AS run_id, regexp_extract(line, 'profiled_images=([0-9]+)', 1)::BIGINT AS images,
    regexp_extract(line, 'profiled_seconds=([0-9.]+)', 1)::DOUBLE AS seconds
  FROM rank_logs WHERE line LIKE '%profiled_images=%' AND line LIKE '%profiled_seconds=%'),
speed AS (SELECT run_id, CASE WHEN max(seconds) > 0 THEN sum(images) / max(seconds) END AS images_per_s FROM lines GROUP BY run_id)
SELECT run_id, rank, step_us, a / step_us, b / step_us, c / step_us, d / step_us,
  CASE greatest(a, b, c, d) WHEN a THEN 'compute' WHEN b THEN 'communication' WHEN c THEN 'input' ELSE 'other' END, images_per_s
FROM totals LEFT JOIN speed USING (run_id) WHERE step_us > 0
