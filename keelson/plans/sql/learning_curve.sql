-- Per trial and round: folds with a row, mean train AUC and mean non-null validation AUC.
WITH c AS (SELECT DISTINCT * FROM trial_curves)
SELECT trial_id, step, any_value(study_id) AS study_id, CAST(count(DISTINCT fold) AS INTEGER) AS folds,
       avg(train_auc) AS train_auc, avg(valid_auc) AS valid_auc
FROM c GROUP BY trial_id, step ORDER BY trial_id, step
