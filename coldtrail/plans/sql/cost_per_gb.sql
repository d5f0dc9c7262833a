-- Per run with replay samples: duration, events sent, compute cost and cost per gigabyte.
WITH r AS (
  SELECT run_id,
    max(value) FILTER (WHERE name = 'replay_duration_seconds' AND isfinite(value)) AS duration_seconds,
    max(value) FILTER (WHERE name = 'replay_sent_events_total' AND isfinite(value)) AS sent_events
  FROM metric_samples WHERE starts_with(name, 'replay_') GROUP BY run_id)
SELECT run_id, duration_seconds, sent_events,
  0.196 * duration_seconds / 3600.0 + 0.0005 AS run_cost_usd,
  CASE WHEN sent_events <> 0
       THEN (0.196 * duration_seconds / 3600.0 + 0.0005) / (sent_events * 200.0 / 1e9) END AS cost_per_gb
FROM r
