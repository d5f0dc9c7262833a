-- Per run and stream instance: the first scrape whose counter signature has settled.
WITH expected AS (
  SELECT run_id, max(value) AS expected FROM metric_samples
  WHERE name = 'replay_loaded_events' AND isfinite(value) GROUP BY run_id),
p AS (
  SELECT run_id, instance, ts,
    CAST(trunc(coalesce(max(value) FILTER (WHERE name = 'stream_processed_events_total' AND isfinite(value)), 0)) AS BIGINT) AS processed_events,
    CAST(trunc(coalesce(max(value) FILTER (WHERE name = 'stream_invalid_events_total' AND isfinite(value)), 0)) AS BIGINT) AS invalid_events,
    CAST(trunc(coalesce(max(value) FILTER (WHERE name = 'stream_deduplicated_events_total' AND isfinite(value)), 0)) AS BIGINT) AS deduplicated_events,
    CAST(trunc(coalesce(max(value) FILTER (WHERE name = 'stream_breach_events_total' AND isfinite(value)), 0)) AS BIGINT) AS breach_events
  FROM metric_samples WHERE instance <> 'replay-0' GROUP BY run_id, instance, ts),
q AS (
  SELECT *, lag(processed_events) OVER w AS pp, lag(invalid_events) OVER w AS pi,
         lag(deduplicated_events) OVER w AS pd, lag(breach_events) OVER w AS pb,
         row_number() OVER w AS idx
  FROM p WINDOW w AS (PARTITION BY run_id, instance ORDER BY ts)),
r AS (
  SELECT *, (pp IS NOT NULL AND pp = processed_events AND pi = invalid_events
             AND pd = deduplicated_events AND pb = breach_events
             AND NOT (processed_events = 0 AND invalid_events = 0 AND deduplicated_events = 0
                      AND breach_events = 0)) AS same
  FROM q),
k AS (
  SELECT *, idx - max(CASE WHEN NOT same THEN idx END)
                    OVER (PARTITION BY run_id, instance ORDER BY ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stable
  FROM r),
z AS (
  SELECT k.*, (stable >= 3 OR (stable >= 1 AND coalesce(
           processed_events + invalid_events + deduplicated_events >= e.expected, false))) AS settled
  FROM k LEFT JOIN expected e ON k.run_id = e.run_id)
SELECT run_id, instance,
  min(ts) FILTER (WHERE settled) AS settled_at,
  arg_min(processed_events, ts) FILTER (WHERE settled) AS processed_events,
  arg_min(invalid_events, ts) FILTER (WHERE settled) AS invalid_events,
  arg_min(deduplicated_events, ts) FILTER (WHERE settled) AS deduplicated_events,
  arg_min(breach_events, ts) FILTER (WHERE settled) AS breach_events
FROM z GROUP BY run_id, instance
