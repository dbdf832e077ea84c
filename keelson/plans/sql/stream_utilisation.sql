-- Captured span, busy time (union of intervals), idle gaps and longest gap per run, rank and stream.
WITH s AS (SELECT DISTINCT * FROM spans WHERE ph = 'X' AND dur_us >= 0),
o AS (SELECT run_id, rank, stream, ts_us, ts_us + dur_us AS e,
             max(ts_us + dur_us) OVER (PARTITION BY run_id, rank, stream ORDER BY ts_us, ts_us + dur_us
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
      FROM s),
g AS (SELECT *, CASE WHEN ts_us > prev_end THEN ts_us - prev_end END AS gap FROM o)
SELECT run_id, rank, stream, CAST(max(e) - min(ts_us) AS BIGINT) AS captured_us,
       CAST(max(e) - min(ts_us) - coalesce(sum(gap), 0) AS BIGINT) AS busy_us,
       CASE WHEN max(e) - min(ts_us) > 0 THEN (max(e) - min(ts_us) - coalesce(sum(gap), 0)) / (max(e) - min(ts_us)) END AS utilisation,
       CAST(count(gap) AS BIGINT) AS gaps, CAST(coalesce(max(gap), 0) AS BIGINT) AS max_gap_us
FROM g GROUP BY run_id, rank, stream ORDER BY 1, 2, 3
