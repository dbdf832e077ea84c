-- Per experiment, the newest finished train or retrain run with a model, and its location.
WITH c AS (
  SELECT experiment_id, run_id, start_time,
         CASE WHEN length(coalesce(tags['model_uri'], '')) > 0 THEN tags['model_uri'] ELSE 'runs:/' || run_id || '/model' END AS model_uri
  FROM runs
  WHERE status = 'FINISHED' AND tags['pipeline_step'] IN ('train', 'retrain')
    AND (length(coalesce(tags['model_uri'], '')) > 0 OR coalesce(has_model_artifact, false)))
SELECT experiment_id, run_id, start_time, model_uri FROM (
  SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY start_time DESC, run_id DESC) AS rn FROM c)
WHERE rn = 1 ORDER BY experiment_id
