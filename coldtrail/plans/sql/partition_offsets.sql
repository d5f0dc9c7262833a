-- Highest offset, distinct offsets and latest ingest time per topic partition.
SELECT partition, max("offset") AS last_offset, count(DISTINCT "offset") AS records,
       max("timestamp") AS last_ingest_ts
FROM sensor_messages
GROUP BY partition
