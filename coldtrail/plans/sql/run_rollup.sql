-- Per run and role: summed batch-log counts, processed-weighted mean latency, worst p95 and p99.
WITH l AS (
  SELECT run_id, role, regexp_extract(line, 'Batch (\d+) summary valid=(\d+) invalid=(\d+) deduplicated=(\d+) breach=(\d+) processed=(\d+) avg_e2e_latency_s=(n/a|\d+(?:\.\d+)?) p95_e2e_latency_s=(n/a|\d+(?:\.\d+)?)(?: p99_e2e_latency_s=(n/a|\d+(?:\.\d+)?))?', ['b', 'v', 'i', 'd', 'r', 'p', 'a', 'q', 'z']) AS g
  FROM run_log_lines
  WHERE kind = 'log' AND role <> 'producer' AND regexp_matches(line, 'Batch (\d+) summary valid=(\d+) invalid=(\d+) deduplicated=(\d+) breach=(\d+) processed=(\d+) avg_e2e_latency_s=(n/a|\d+(?:\.\d+)?) p95_e2e_latency_s=(n/a|\d+(?:\.\d+)?)(?: p99_e2e_latency_s=(n/a|\d+(?:\.\d+)?))?')),
b AS (
  SELECT run_id, role, TRY_CAST(g.i AS BIGINT) AS invalid_count, TRY_CAST(g.d AS BIGINT) AS deduplicated_count,
    TRY_CAST(g.r AS BIGINT) AS breach_count, TRY_CAST(g.p AS BIGINT) AS processed_count,
    CASE WHEN g.a = 'n/a' THEN NULL ELSE TRY_CAST(g.a AS DOUBLE) END AS avg_latency,
    CASE WHEN g.q = 'n/a' THEN NULL ELSE TRY_CAST(g.q AS DOUBLE) END AS p95_latency,
    CASE WHEN g.z IN ('', 'n/a') THEN NULL ELSE TRY_CAST(g.z AS DOUBLE) END AS p99_latency
  FROM l),
agg AS (
SELECT run_id, role,
  CAST(sum(processed_count) AS BIGINT) AS processed_events, CAST(sum(invalid_count) AS BIGINT) AS invalid_events,
  CAST(sum(deduplicated_count) AS BIGINT) AS deduplicated_events, CAST(sum(breach_count) AS BIGINT) AS breach_events,
  sum(avg_latency * processed_count) FILTER (WHERE avg_latency IS NOT NULL AND processed_count > 0)
    / sum(processed_count) FILTER (WHERE avg_latency IS NOT NULL AND processed_count > 0) AS a,
  max(p95_latency) AS q, max(p99_latency) AS z
FROM b GROUP BY run_id, role)
SELECT run_id, role, processed_events, invalid_events, deduplicated_events, breach_events,
  (CASE WHEN ((a * 100.0) - floor((a * 100.0)) = 0.5) AND (-(((a * 100.0) - ((a * 134217729.0) - ((a * 134217729.0) - a)) * 100.0) - (a - ((a * 134217729.0) - ((a * 134217729.0) - a))) * 100.0)) < 0 THEN floor((a * 100.0)) WHEN ((a * 100.0) - floor((a * 100.0)) = 0.5) AND (-(((a * 100.0) - ((a * 134217729.0) - ((a * 134217729.0) - a)) * 100.0) - (a - ((a * 134217729.0) - ((a * 134217729.0) - a))) * 100.0)) > 0 THEN floor((a * 100.0)) + 1 ELSE round_even((a * 100.0), 0) END) / 100.0 AS avg_end_to_end_latency_seconds,
  (CASE WHEN ((q * 100.0) - floor((q * 100.0)) = 0.5) AND (-(((q * 100.0) - ((q * 134217729.0) - ((q * 134217729.0) - q)) * 100.0) - (q - ((q * 134217729.0) - ((q * 134217729.0) - q))) * 100.0)) < 0 THEN floor((q * 100.0)) WHEN ((q * 100.0) - floor((q * 100.0)) = 0.5) AND (-(((q * 100.0) - ((q * 134217729.0) - ((q * 134217729.0) - q)) * 100.0) - (q - ((q * 134217729.0) - ((q * 134217729.0) - q))) * 100.0)) > 0 THEN floor((q * 100.0)) + 1 ELSE round_even((q * 100.0), 0) END) / 100.0 AS p95_end_to_end_latency_seconds,
  (CASE WHEN ((z * 100.0) - floor((z * 100.0)) = 0.5) AND (-(((z * 100.0) - ((z * 134217729.0) - ((z * 134217729.0) - z)) * 100.0) - (z - ((z * 134217729.0) - ((z * 134217729.0) - z))) * 100.0)) < 0 THEN floor((z * 100.0)) WHEN ((z * 100.0) - floor((z * 100.0)) = 0.5) AND (-(((z * 100.0) - ((z * 134217729.0) - ((z * 134217729.0) - z)) * 100.0) - (z - ((z * 134217729.0) - ((z * 134217729.0) - z))) * 100.0)) > 0 THEN floor((z * 100.0)) + 1 ELSE round_even((z * 100.0), 0) END) / 100.0 AS p99_end_to_end_latency_seconds
FROM agg
