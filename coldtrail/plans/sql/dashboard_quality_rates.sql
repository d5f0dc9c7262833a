-- Per run: latest non-NaN counters summed over stream instances, and the dashboard's rates.
WITH l AS (
  SELECT run_id, instance, name, arg_max(value, ts) AS value FROM metric_samples
  WHERE instance <> 'replay-0' AND isfinite(value)
    AND name IN ('stream_processed_events_total', 'stream_invalid_events_total',
                 'stream_deduplicated_events_total', 'stream_breach_events_total')
  GROUP BY run_id, instance, name),
t AS (
  SELECT run_id,
    coalesce(sum(value) FILTER (WHERE name = 'stream_processed_events_total'), 0.0) AS processed_events,
    coalesce(sum(value) FILTER (WHERE name = 'stream_invalid_events_total'), 0.0) AS invalid_events,
    coalesce(sum(value) FILTER (WHERE name = 'stream_deduplicated_events_total'), 0.0) AS deduplicated_events,
    coalesce(sum(value) FILTER (WHERE name = 'stream_breach_events_total'), 0.0) AS breach_events
  FROM l GROUP BY run_id)
SELECT run_id, processed_events, invalid_events, deduplicated_events, breach_events,
  100.0 * invalid_events / greatest(processed_events + invalid_events, 1.0) AS invalid_rate_pct,
  100.0 * deduplicated_events / greatest(processed_events + invalid_events, 1.0) AS deduplication_rate_pct,
  100.0 * breach_events / greatest(processed_events, 1.0) AS breach_rate_pct
FROM t
