-- The 100 events with the highest latency (nulls last, ties by event id), ranked.
SELECT CAST(row_number() OVER (ORDER BY latency_ms DESC NULLS LAST, event_id) AS INTEGER) AS rank,
       event_id, event_ts, region, event_type, latency_ms
FROM telemetry ORDER BY latency_ms DESC NULLS LAST, event_id LIMIT 100
