-- Per 30-second ingest batch: input, valid, invalid, deduplicated, processed and breach counts.
{readings}
SELECT b.batch_id, b.input_count, b.valid_count, b.rule_failures + coalesce(k.unknown, 0) AS invalid_count,
  b.valid_count - coalesce(k.kept, 0) AS deduplicated_count, coalesce(p.processed_count, 0) AS processed_count,
  coalesce(p.breach_count, 0) AS breach_count
FROM (SELECT epoch_us(kafka_ingest_ts) // 30000000 AS batch_id, count(*) AS input_count,
        count(*) FILTER (WHERE invalid_reason IS NULL) AS valid_count,
        count(*) FILTER (WHERE invalid_reason IS NOT NULL) AS rule_failures FROM classified GROUP BY 1) b
LEFT JOIN (SELECT epoch_us(kafka_ingest_ts) // 30000000 AS batch_id, count(*) AS kept,
        count(*) FILTER (WHERE device_id NOT IN (SELECT device_id FROM lookup)) AS unknown FROM dedup GROUP BY 1) k
  ON b.batch_id = k.batch_id
LEFT JOIN (SELECT epoch_us(kafka_ingest_ts) // 30000000 AS batch_id, count(*) AS processed_count,
        count(*) FILTER (WHERE breach_status = 'breach') AS breach_count FROM processed GROUP BY 1) p
  ON b.batch_id = p.batch_id
