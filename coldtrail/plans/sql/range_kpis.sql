-- Per run and stream instance: mean latency gauges, peak throughput and peak consumer lag.
WITH s AS (SELECT DISTINCT run_id, instance, name, ts, value FROM metric_samples
           WHERE instance <> 'replay-0' AND isfinite(value))
SELECT run_id, instance,
  avg(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') AS avg_latency,
  avg(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') AS p95_latency,
  avg(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') AS p99_latency,
  avg(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') AS ingest_to_state_p95,
  max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') AS peak_throughput_eps,
  max(value) FILTER (WHERE name = 'stream_consumer_lag_records') AS peak_consumer_lag
FROM s GROUP BY run_id, instance
