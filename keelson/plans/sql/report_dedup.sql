-- Attempts, unique and duplicated trials, and attempt, first-write and last-write mean scores per study.
WITH t AS (
  SELECT study_id, trial_id, count(*) AS rows, sum(score) AS s, count(score) AS n,
         arg_min(score, (reported_at, attempt)) AS first_score,
         arg_max(score, (reported_at, attempt)) AS last_score
  FROM trial_reports GROUP BY study_id, trial_id)
SELECT study_id, CAST(sum(rows) AS BIGINT) AS attempts, CAST(count(*) AS BIGINT) AS unique_trials,
       CAST(count(*) FILTER (WHERE rows > 1) AS BIGINT) AS duplicated_ids,
       sum(s) / sum(n) AS attempt_mean, avg(first_score) AS first_write_mean, avg(last_score) AS last_write_mean
FROM t GROUP BY study_id ORDER BY study_id
