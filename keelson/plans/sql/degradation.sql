-- Relative RMSE increase of each finished monitoring run over the latest earlier finished training run.
WITH m AS (SELECT run_id, experiment_id, start_time, metrics['rmse'] AS cur_rmse FROM runs
           WHERE status = 'FINISHED' AND tags['pipeline_step'] = 'monitor' AND metrics['rmse'] IS NOT NULL
             AND NOT isnan(metrics['rmse'])),
t AS (SELECT run_id, experiment_id, start_time, metrics['root_mean_squared_error'] AS rmse FROM runs
      WHERE status = 'FINISHED' AND tags['pipeline_step'] = 'train' AND metrics['root_mean_squared_error'] IS NOT NULL
        AND NOT isnan(metrics['root_mean_squared_error'])),
b AS (SELECT m.run_id, arg_max(t.run_id, (t.start_time, t.run_id)) AS base_run_id, arg_max(t.rmse, (t.start_time, t.run_id)) AS base_rmse
      FROM m JOIN t ON t.experiment_id = m.experiment_id AND t.start_time < m.start_time GROUP BY m.run_id)
SELECT m.run_id, m.experiment_id, m.cur_rmse, b.base_run_id, b.base_rmse,
       CASE WHEN b.base_rmse > 0 THEN (m.cur_rmse - b.base_rmse) / b.base_rmse END AS degradation,
       coalesce(CASE WHEN b.base_rmse > 0 THEN (m.cur_rmse - b.base_rmse) / b.base_rmse END > 0.10, false) AS retrain
FROM m LEFT JOIN b USING (run_id) ORDER BY m.run_id
