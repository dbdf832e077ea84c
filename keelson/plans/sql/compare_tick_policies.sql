WITH r AS (SELECT * REPLACE (p.policy AS policy) FROM zone_reports, (VALUES ('blocking', 1.0, NULL), ('async', 0.75, 2000000)) p(policy, share, wait)),
settings AS (SELECT * FROM (VALUES ('blocking', 1.0, NULL), ('async', 0.75, 2000000)) p(policy, share, wait)),
active AS (SELECT run_id, count(DISTINCT zone_id) AS zones FROM zone_reports GROUP BY run_id),
opened AS (SELECT run_id, tick_id, min(tick_opened_at) AS o FROM zone_reports GROUP BY ALL),
firsts AS (
  SELECT run_id, tick_id, zone_id, min((arrived_at, report_id)) AS f
  FROM zone_reports JOIN opened USING (run_id, tick_id) WHERE arrived_at >= o GROUP BY ALL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, tick_id ORDER BY f) AS place, count(*) OVER (PARTITION BY run_id, tick_id) AS z FROM firsts),
closed AS (
  SELECT o.run_id, o.tick_id, s.policy, o.o, least(o.o + to_microseconds(s.wait), (
    SELECT any_value(f[1]) FROM placed p WHERE p.run_id = o.run_id AND p.tick_id = o.tick_id AND p.place = least(ceil(s.share * a.zones), p.z))) AS c
  FROM opened o JOIN active a USING (run_id) CROSS JOIN settings s),
states AS (
  SELECT r.*, o, c, CASE WHEN arrived_at < o THEN 'inactive' WHEN arrived_at > c THEN 'late' ELSE 'in time' END AS state
  FROM r JOIN closed USING (run_id, tick_id, policy)),
labels AS (
  SELECT *, CASE WHEN state <> 'in time' THEN state
    WHEN row_number() OVER (PARTITION BY run_id, tick_id, zone_id, policy, state ORDER BY arrived_at, report_id) = 1 THEN 'accepted' ELSE 'duplicate' END AS label
  FROM states),
pairs AS (
  SELECT z.run_id, z.zone_id, t.tick_id, s.policy
  FROM (SELECT DISTINCT run_id, zone_id FROM zone_reports) z JOIN opened t USING (run_id) CROSS JOIN settings s),
decided AS (
  SELECT p.*, l.decision AS accepted, coalesce(last_value(l.decision IGNORE NULLS) OVER (
    PARTITION BY p.run_id, p.zone_id, p.policy ORDER BY p.tick_id), 'OK') AS decision
  FROM pairs p LEFT JOIN (SELECT * FROM labels WHERE label = 'accepted') l USING (run_id, zone_id, tick_id, policy)),
changed AS (
  SELECT run_id, count(*) FILTER (a.decision <> b.decision) AS n
  FROM (SELECT * FROM decided WHERE policy = 'async') a JOIN (SELECT * FROM decided WHERE policy = 'blocking') b USING (run_id, zone_id, tick_id) GROUP BY run_id),
ticks AS (
  SELECT run_id, policy, count(*) AS ticks, avg(epoch_us(c) - epoch_us(o)) / 1e6 AS mean_s, max(epoch_us(c) - epoch_us(o)) / 1e6 AS max_s FROM closed GROUP BY ALL)
SELECT run_id, policy, ticks, mean_s, max_s,
  (SELECT count(*) FROM decided d WHERE d.run_id = t.run_id AND d.policy = t.policy AND accepted IS NULL) AS fallbacks,
  (SELECT count(*) FROM labels l WHERE l.run_id = t.run_id AND l.policy = t.policy AND label = 'late') AS late,
  (SELECT count(*) FROM labels l WHERE l.run_id = t.run_id AND l.policy = t.policy AND label = 'duplicate') AS duplicates, n
FROM ticks t JOIN changed USING (run_id)
