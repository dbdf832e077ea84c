-- Events, mean latency, total spend and paid-event rate per region (null region is its own group).
SELECT region, CAST(count(*) AS BIGINT) AS events, avg(latency_ms) AS mean_latency_ms,
       sum(CAST(spend_usd AS DOUBLE)) AS total_spend,
       count(*) FILTER (WHERE spend_usd > 0) / count(*) AS paid_event_rate
FROM telemetry GROUP BY region ORDER BY events DESC, region ASC NULLS LAST
