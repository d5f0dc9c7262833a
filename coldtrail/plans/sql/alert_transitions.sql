-- Per series and alert rule: entries into firing, and whether the last sample fires.
WITH rules(alertname, name, threshold, for_seconds) AS (
  VALUES ('HighLatency', 'stream_latest_batch_avg_latency_seconds', 5.0, 60.0),
         ('ConsumerLagBuilding', 'stream_consumer_lag_records', 1000.0, 120.0)),
s AS (
  SELECT DISTINCT m.run_id, m.instance, m.ts, m.value, r.alertname, r.threshold, r.for_seconds
  FROM metric_samples m JOIN rules r ON m.name = r.name),
t AS (SELECT *, (isfinite(value) AND value > threshold) AS tru FROM s),
l AS (SELECT *, lag(tru) OVER (PARTITION BY run_id, instance, alertname ORDER BY ts) AS prev_tru FROM t),
st AS (
  SELECT *, max(CASE WHEN tru AND NOT coalesce(prev_tru, false) THEN ts END)
              OVER (PARTITION BY run_id, instance, alertname ORDER BY ts
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_start
  FROM l),
states AS (
  SELECT run_id, instance, alertname, ts, value,
         CASE WHEN NOT tru THEN 'inactive'
              WHEN epoch_us(ts) - epoch_us(streak_start) >= for_seconds * 1000000 THEN 'firing'
              ELSE 'pending' END AS state
  FROM st)
, f AS (
  SELECT *, state = 'firing' AS firing,
         lag(state = 'firing') OVER (PARTITION BY run_id, instance, alertname ORDER BY ts) AS prev_firing
  FROM states)
SELECT run_id, instance, alertname,
       CAST(count(*) FILTER (WHERE firing AND NOT coalesce(prev_firing, false)) AS BIGINT) AS firing_transitions,
       arg_max(firing, ts) AS firing_at_end
FROM f GROUP BY run_id, instance, alertname
