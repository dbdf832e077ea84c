-- Champion version of taxi_tip_000_0 at each monitoring run's start, and the version it would roll back to.
WITH a AS (SELECT DISTINCT * FROM alias_log WHERE model_name = 'taxi_tip_000_0' AND alias = 'champion'),
h AS (SELECT set_at, version, lag(version) OVER (ORDER BY set_at, version) AS rollback_version FROM a),
r AS (SELECT run_id, start_time FROM runs WHERE tags['pipeline_step'] = 'monitor'),
j AS (SELECT r.run_id, arg_max(h.version, (h.set_at, h.version)) AS version,
             arg_max(h.rollback_version, (h.set_at, h.version)) AS rollback_version
      FROM r JOIN h ON h.set_at <= r.start_time GROUP BY r.run_id)
SELECT r.run_id, r.start_time, j.version, j.rollback_version FROM r LEFT JOIN j USING (run_id) ORDER BY r.run_id
