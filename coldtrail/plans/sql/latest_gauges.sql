-- Per batch: latencies keep their last non-null value in the process; lag and watermark delay default to 0.
SELECT run_id, role, process_started_at, batch_id, trigger_at,
  coalesce(last_value(avg_latency_seconds IGNORE NULLS) OVER w, 0.0) AS avg_latency_seconds,
  coalesce(last_value(p95_latency_seconds IGNORE NULLS) OVER w, 0.0) AS p95_latency_seconds,
  coalesce(last_value(p99_latency_seconds IGNORE NULLS) OVER w, 0.0) AS p99_latency_seconds,
  coalesce(event_time_lag_p95_seconds, 0.0) AS event_time_lag_p95_seconds,
  coalesce(watermark_delay_seconds, 0.0) AS watermark_delay_seconds,
  duration_seconds
FROM batch_records
WINDOW w AS (PARTITION BY run_id, role, process_started_at ORDER BY trigger_at, batch_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
