-- Per run and 15-second instant: worst gauges over stream instances, mode and latency traffic light.
WITH s AS (SELECT *, to_timestamp((epoch_us(ts) // 15000000) * 15) AS instant FROM metric_samples
           WHERE instance <> 'replay-0' AND isfinite(value)),
a AS (
  SELECT run_id, instant,
    max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') AS max_avg_latency,
    max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') AS max_p95_latency,
    max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') AS max_throughput_eps,
    max(value) FILTER (WHERE name = 'stream_consumer_lag_records') AS max_consumer_lag,
    count(DISTINCT instance) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') AS reporting_instances
  FROM s GROUP BY run_id, instant)
SELECT run_id, instant, max_avg_latency, max_p95_latency, max_throughput_eps, max_consumer_lag,
  reporting_instances,
  CASE reporting_instances WHEN 1 THEN 'baseline' WHEN 2 THEN 'split' END AS mode,
  CASE WHEN max_avg_latency < 5 THEN 'green' WHEN max_avg_latency < 8 THEN 'yellow'
       WHEN max_avg_latency >= 8 THEN 'red' END AS latency_level
FROM a
