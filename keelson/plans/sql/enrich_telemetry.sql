-- Hour, purchase and crash flags and latency band of every telemetry event.
SELECT event_id, CAST(hour(event_ts) AS INTEGER) AS hour, event_type = 'purchase' AS is_purchase,
       event_type = 'crash' AS is_crash,
       CASE WHEN latency_ms > -1 AND latency_ms <= 60 THEN 'fast' WHEN latency_ms > 60 AND latency_ms <= 120 THEN 'stable'
            WHEN latency_ms > 120 AND latency_ms <= 240 THEN 'slow' WHEN latency_ms > 240 THEN 'spiky' END AS latency_band
FROM telemetry
