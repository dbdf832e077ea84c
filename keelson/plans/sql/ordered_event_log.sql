SELECT row_number() OVER (ORDER BY event_ts, event_id) AS position, event_id, event_ts, player_id, session_id, region, platform,
  event_type, level_id, latency_ms, spend_usd, is_test_user, ingested_at
FROM telemetry
