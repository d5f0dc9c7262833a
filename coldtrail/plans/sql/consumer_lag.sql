-- Per distinct end-offset poll and partition: highest offset ingested by the poll time and the lag.
WITH polls AS (SELECT DISTINCT polled_at, partition, end_offset FROM end_offsets),
consumed AS (
  SELECT p.polled_at, p.partition, p.end_offset, max(m."offset") AS consumed_offset
  FROM polls p LEFT JOIN sensor_messages m
    ON m.partition = p.partition AND m."timestamp" <= p.polled_at
  GROUP BY p.polled_at, p.partition, p.end_offset)
SELECT polled_at, partition, end_offset, consumed_offset,
       CAST(CASE WHEN consumed_offset IS NULL THEN 0
                 ELSE greatest(0, end_offset - (consumed_offset + 1)) END AS BIGINT) AS lag
FROM consumed
