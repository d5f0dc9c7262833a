-- Split runs: latency and throughput from the hot process, everything else from the cold one.
WITH t AS (
  SELECT run_id, role, line_no, trim(line, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS t
  FROM run_log_lines WHERE kind = 'metrics'),
s AS (
  SELECT run_id, role, line_no,
    regexp_extract(t, '^([a-zA-Z_:][a-zA-Z0-9_:]*)\s+(-?\d+(?:\.\d+)?)$', 1) AS name,
    CAST(regexp_extract(t, '^([a-zA-Z_:][a-zA-Z0-9_:]*)\s+(-?\d+(?:\.\d+)?)$', 2) AS DOUBLE) AS value
  FROM t WHERE regexp_matches(t, '^([a-zA-Z_:][a-zA-Z0-9_:]*)\s+(-?\d+(?:\.\d+)?)$')),
last AS (
  SELECT run_id, role, name, arg_max(value, line_no) AS value FROM s
  WHERE name IN ('stream_processed_events_total', 'stream_invalid_events_total', 'stream_deduplicated_events_total', 'stream_breach_events_total', 'stream_latest_batch_avg_latency_seconds', 'stream_latest_batch_p95_latency_seconds', 'stream_latest_batch_p99_latency_seconds', 'stream_latest_batch_event_time_lag_p95_seconds', 'stream_latest_batch_ingest_to_state_p95_seconds', 'stream_hot_batch_duration_seconds', 'stream_cold_batch_duration_seconds', 'stream_observed_throughput_eps', 'stream_pod_restart_count', 'stream_queries_active', 'stream_cumulative_processed_events', 'stream_watermark_delay_seconds', 'stream_consumer_lag_records') GROUP BY run_id, role, name),
snap AS (
SELECT run_id, role,
  CAST(trunc(max(value) FILTER (WHERE name = 'stream_processed_events_total')) AS BIGINT) AS processed_events,
  CAST(trunc(max(value) FILTER (WHERE name = 'stream_invalid_events_total')) AS BIGINT) AS invalid_events,
  CAST(trunc(max(value) FILTER (WHERE name = 'stream_deduplicated_events_total')) AS BIGINT) AS deduplicated_events,
  CAST(trunc(max(value) FILTER (WHERE name = 'stream_breach_events_total')) AS BIGINT) AS breach_events,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_latest_batch_avg_latency_seconds') * 100.0), 0) END) / 100.0 AS avg_end_to_end_latency_seconds,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_latest_batch_p95_latency_seconds') * 100.0), 0) END) / 100.0 AS p95_end_to_end_latency_seconds,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_latest_batch_p99_latency_seconds') * 100.0), 0) END) / 100.0 AS p99_end_to_end_latency_seconds,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_latest_batch_event_time_lag_p95_seconds') * 100.0), 0) END) / 100.0 AS event_time_lag_p95_seconds,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_latest_batch_ingest_to_state_p95_seconds') * 100.0), 0) END) / 100.0 AS ingest_to_state_p95_seconds,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_hot_batch_duration_seconds') * 100.0), 0) END) / 100.0 AS hot_batch_duration_seconds,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_cold_batch_duration_seconds') * 100.0), 0) END) / 100.0 AS cold_batch_duration_seconds,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_observed_throughput_eps'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_observed_throughput_eps')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_observed_throughput_eps'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_observed_throughput_eps')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_observed_throughput_eps') * 100.0), 0) END) / 100.0 AS observed_throughput_eps,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_pod_restart_count'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_pod_restart_count') - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_pod_restart_count')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_pod_restart_count'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_pod_restart_count') - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_pod_restart_count')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_pod_restart_count') * 100.0), 0) END) / 100.0 AS pod_restart_count,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_queries_active'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_queries_active') - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_queries_active')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_queries_active'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_queries_active') - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_queries_active') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_queries_active')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_queries_active') * 100.0), 0) END) / 100.0 AS queries_active,
  CAST(trunc(max(value) FILTER (WHERE name = 'stream_cumulative_processed_events')) AS BIGINT) AS cumulative_processed_events,
  (CASE WHEN ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds')))) * 100.0)) < 0 THEN floor((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0)) WHEN ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0) - floor((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0)) = 0.5) AND (-(((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0) - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds'))) * 100.0) - (max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - ((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 134217729.0) - max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds')))) * 100.0)) > 0 THEN floor((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0)) + 1 ELSE round_even((max(value) FILTER (WHERE name = 'stream_watermark_delay_seconds') * 100.0), 0) END) / 100.0 AS watermark_delay_seconds,
  CAST(trunc(max(value) FILTER (WHERE name = 'stream_consumer_lag_records')) AS BIGINT) AS consumer_lag_records
FROM last GROUP BY run_id, role),
split_runs AS (
  SELECT s.run_id FROM evaluation_runs e JOIN (SELECT DISTINCT run_id FROM snap WHERE role IN ('hot', 'cold')) s
    ON e.run_id = s.run_id WHERE e.pipeline = 'split')
SELECT r.run_id,
  c.processed_events,
  c.invalid_events,
  c.deduplicated_events,
  c.breach_events,
  h.avg_end_to_end_latency_seconds,
  h.p95_end_to_end_latency_seconds,
  h.p99_end_to_end_latency_seconds,
  c.event_time_lag_p95_seconds,
  h.ingest_to_state_p95_seconds,
  h.hot_batch_duration_seconds,
  c.cold_batch_duration_seconds,
  h.observed_throughput_eps,
  c.pod_restart_count,
  c.queries_active,
  c.cumulative_processed_events,
  c.watermark_delay_seconds,
  c.consumer_lag_records
FROM split_runs r
LEFT JOIN (SELECT * FROM snap WHERE role = 'cold') c ON r.run_id = c.run_id
LEFT JOIN (SELECT * FROM snap WHERE role = 'hot') h ON r.run_id = h.run_id
