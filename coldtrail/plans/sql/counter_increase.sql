-- Per counter series and minute: sum of steps between consecutive non-NaN samples, resets counted as the new value.
WITH s AS (
  SELECT DISTINCT run_id, instance, name, ts, value FROM metric_samples
  WHERE name IN ('stream_processed_events_total', 'stream_invalid_events_total',
                 'stream_deduplicated_events_total', 'stream_breach_events_total')
    AND isfinite(value)),
st AS (
  SELECT *, lag(value) OVER (PARTITION BY run_id, instance, name ORDER BY ts) AS prev FROM s)
SELECT run_id, instance, name, to_timestamp((epoch_us(ts) // 60000000) * 60) AS bucket_start,
       sum(CASE WHEN value < prev THEN value ELSE value - prev END) AS increase
FROM st WHERE prev IS NOT NULL
GROUP BY run_id, instance, name, bucket_start
