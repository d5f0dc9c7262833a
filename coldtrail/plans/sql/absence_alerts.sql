-- Gaps over 30 s between a stream process's batch-id samples, and from its last sample to the run's last scrape.
WITH last_scrape AS (SELECT run_id, max(ts) AS as_of FROM metric_samples GROUP BY run_id),
s AS (SELECT DISTINCT run_id, instance, ts FROM metric_samples
      WHERE instance <> 'replay-0' AND name = 'stream_latest_batch_id'),
g AS (SELECT run_id, instance, lag(ts) OVER (PARTITION BY run_id, instance ORDER BY ts) AS gap_start,
             ts AS gap_end FROM s),
tail AS (SELECT run_id, instance, max(ts) AS gap_start FROM s GROUP BY run_id, instance),
gaps AS (SELECT run_id, instance, gap_start, gap_end FROM g WHERE gap_start IS NOT NULL
         UNION ALL
         SELECT t.run_id, t.instance, t.gap_start, a.as_of FROM tail t JOIN last_scrape a ON t.run_id = a.run_id)
SELECT run_id, instance, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds,
       gap_start + INTERVAL 30 SECOND AS fired_at
FROM gaps WHERE epoch_us(gap_end) - epoch_us(gap_start) > 30000000
