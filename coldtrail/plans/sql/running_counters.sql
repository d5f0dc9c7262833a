-- Running event totals per run and role; processed carries across restarts, the rest restart per process.
WITH b AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, role, process_started_at
                               ORDER BY trigger_at, batch_id) = 1 AS first_of_process
  FROM batch_records)
SELECT run_id, role, process_started_at, batch_id, trigger_at,
  CAST(sum(processed_count) OVER run_order AS BIGINT) AS processed_total,
  CAST(sum(invalid_count) OVER process_order AS BIGINT) AS invalid_total,
  CAST(sum(deduplicated_count) OVER process_order AS BIGINT) AS deduplicated_total,
  CAST(sum(breach_count) OVER process_order AS BIGINT) AS breach_total,
  CAST(sum(CASE WHEN first_of_process THEN 1 ELSE 0 END) OVER run_order AS BIGINT) AS restarts
FROM b
WINDOW run_order AS (PARTITION BY run_id, role ORDER BY trigger_at, process_started_at, batch_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
       process_order AS (PARTITION BY run_id, role, process_started_at ORDER BY trigger_at, batch_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
