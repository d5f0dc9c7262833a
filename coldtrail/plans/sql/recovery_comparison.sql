-- Per pipeline and instance: seconds from the last scrape before a restart to all queries active, and on to the next batch.
WITH s AS (SELECT DISTINCT m.run_id, instance, ts, name, value, pipeline
           FROM metric_samples m JOIN evaluation_runs e ON m.run_id = e.run_id
           WHERE instance <> 'replay-0' AND NOT isnan(value) AND pipeline IN ('baseline', 'split')),
counts AS (SELECT *, lag(value) OVER (PARTITION BY run_id, instance ORDER BY ts) AS previous
           FROM s WHERE name = 'stream_pod_restart_count'),
restarts AS (SELECT pipeline, run_id, instance, ts,
               lead(ts, 1, TIMESTAMPTZ '9999-01-01') OVER (PARTITION BY run_id, instance ORDER BY ts) AS next_restart
             FROM counts WHERE value > previous),
ready AS (SELECT r.*,
            (SELECT max(s.ts) FROM s WHERE s.run_id = r.run_id AND s.instance = r.instance AND s.ts < r.ts) AS down_at,
            (SELECT min(s.ts) FROM s WHERE s.run_id = r.run_id AND s.instance = r.instance AND s.ts >= r.ts
               AND s.ts < r.next_restart AND name = 'stream_queries_active'
               AND value >= CASE r.pipeline WHEN 'baseline' THEN 2 ELSE 1 END) AS ready_at
          FROM restarts r),
worked AS (SELECT r.*,
             (SELECT min(s.ts) FROM s WHERE s.run_id = r.run_id AND s.instance = r.instance AND s.ts >= r.ready_at
                AND s.ts < r.next_restart AND name = 'stream_latest_batch_id') AS batch_at
           FROM ready r),
seconds AS (SELECT pipeline, instance, (epoch_us(ready_at) - epoch_us(down_at)) / 1000000.0 AS recovery,
              (epoch_us(batch_at) - epoch_us(ready_at)) / 1000000.0 AS first_batch FROM worked)
SELECT pipeline, instance, count(*) AS restarts, min(recovery) AS min_recovery_seconds,
  max(recovery) AS max_recovery_seconds, avg(recovery) AS mean_recovery_seconds, avg(first_batch) AS mean_first_batch_seconds
FROM seconds GROUP BY pipeline, instance
