-- The first report (earliest arrival, ties by smaller id) per run, zone and tick.
SELECT run_id, zone_id, tick_id, arg_min(report_id, (arrived_at, report_id)) AS report_id,
       min(arrived_at) AS arrived_at, arg_min(decision, (arrived_at, report_id)) AS decision
FROM zone_reports GROUP BY run_id, zone_id, tick_id ORDER BY 1, 2, 3
