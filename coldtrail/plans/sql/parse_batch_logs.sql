-- Batch summary lines of stream logs: counts and latencies ('n/a' and a missing p99 are null).
WITH l AS (
  SELECT run_id, role, line_no, regexp_extract(line, 'Batch (\d+) summary valid=(\d+) invalid=(\d+) deduplicated=(\d+) breach=(\d+) processed=(\d+) avg_e2e_latency_s=(n/a|\d+(?:\.\d+)?) p95_e2e_latency_s=(n/a|\d+(?:\.\d+)?)(?: p99_e2e_latency_s=(n/a|\d+(?:\.\d+)?))?', ['b', 'v', 'i', 'd', 'r', 'p', 'a', 'q', 'z']) AS g
  FROM run_log_lines
  WHERE kind = 'log' AND role <> 'producer' AND regexp_matches(line, 'Batch (\d+) summary valid=(\d+) invalid=(\d+) deduplicated=(\d+) breach=(\d+) processed=(\d+) avg_e2e_latency_s=(n/a|\d+(?:\.\d+)?) p95_e2e_latency_s=(n/a|\d+(?:\.\d+)?)(?: p99_e2e_latency_s=(n/a|\d+(?:\.\d+)?))?'))
SELECT run_id, role, line_no,
  TRY_CAST(g.b AS BIGINT) AS batch_id, TRY_CAST(g.v AS BIGINT) AS valid_count,
  TRY_CAST(g.i AS BIGINT) AS invalid_count, TRY_CAST(g.d AS BIGINT) AS deduplicated_count,
  TRY_CAST(g.r AS BIGINT) AS breach_count, TRY_CAST(g.p AS BIGINT) AS processed_count,
  CASE WHEN g.a = 'n/a' THEN NULL ELSE TRY_CAST(g.a AS DOUBLE) END AS avg_latency_seconds,
  CASE WHEN g.q = 'n/a' THEN NULL ELSE TRY_CAST(g.q AS DOUBLE) END AS p95_latency_seconds,
  CASE WHEN g.z IN ('', 'n/a') THEN NULL ELSE TRY_CAST(g.z AS DOUBLE) END AS p99_latency_seconds
FROM l
