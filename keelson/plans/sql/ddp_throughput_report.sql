-- Per run: ranks, reporting ranks, images, seconds, images per second, step time, loss and device of the lowest rank.
WITH l AS (SELECT regexp_extract(log_file, '^(.*)/[^/]*$', 1) AS run, log_file, regexp_replace(line, '\r$', '') AS line
           FROM rank_logs),
s AS (SELECT run, log_file,
             TRY_CAST(regexp_extract(line, '(?:^| )rank=(\S*?)(?: \w+=|$)', 1) AS INTEGER) AS rank,
             regexp_extract(line, '(?:^| )device_name=(.*?)(?: \w+=|$)', 1) AS device_name,
             TRY_CAST(regexp_extract(line, '(?:^| )profiled_images=(.*?)(?: \w+=|$)', 1) AS BIGINT) AS images,
             TRY_CAST(regexp_extract(line, '(?:^| )profiled_seconds=(.*?)(?: \w+=|$)', 1) AS DOUBLE) AS seconds,
             TRY_CAST(regexp_extract(line, '(?:^| )profiled_steps=(.*?)(?: \w+=|$)', 1) AS BIGINT) AS steps,
             TRY_CAST(regexp_extract(line, '(?:^| )loss=(.*?)(?: \w+=|$)', 1) AS DOUBLE) AS loss
      FROM l WHERE line LIKE '%profiled_images=%' AND line LIKE '%profiled_seconds=%'),
f AS (SELECT run, CAST(count(DISTINCT log_file) AS INTEGER) AS ranks FROM l GROUP BY run),
a AS (SELECT run, CAST(count(DISTINCT log_file) AS INTEGER) AS reporting_ranks, CAST(sum(images) AS BIGINT) AS images,
             max(seconds) AS seconds, avg(CASE WHEN steps > 0 THEN 1000.0 * seconds / steps END) AS step_ms_mean,
             avg(loss) AS final_loss, arg_min(device_name, (rank, log_file)) AS device_name
      FROM s GROUP BY run)
SELECT f.run, f.ranks, coalesce(a.reporting_ranks, 0) AS reporting_ranks, a.images, a.seconds,
       CASE WHEN a.seconds > 0 THEN a.images / a.seconds END AS images_per_s, a.step_ms_mean, a.final_loss, a.device_name
FROM f LEFT JOIN a USING (run) ORDER BY f.run
