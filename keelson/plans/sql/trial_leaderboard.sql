-- Per trial: folds, mean best AUC, half-even rounded mean best step, mean last AUC and rank in study.
WITH c AS (SELECT DISTINCT * FROM trial_curves WHERE valid_auc IS NOT NULL),
f AS (
  SELECT study_id, trial_id, fold, max(valid_auc) AS best_auc,
         arg_min(step, (-valid_auc, step)) AS best_step, arg_max(valid_auc, step) AS last_auc
  FROM c GROUP BY study_id, trial_id, fold),
t AS (
  SELECT study_id, trial_id, CAST(count(*) AS INTEGER) AS folds, avg(best_auc) AS mean_best_auc,
         CAST(round_even(avg(best_step), 0) AS INTEGER) AS mean_best_step, avg(last_auc) AS mean_last_auc
  FROM f GROUP BY study_id, trial_id)
SELECT *, CAST(row_number() OVER (PARTITION BY study_id ORDER BY mean_best_auc DESC, trial_id ASC) AS INTEGER) AS rank
FROM t ORDER BY study_id, rank
