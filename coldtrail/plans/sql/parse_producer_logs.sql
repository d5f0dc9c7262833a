-- Per run: the first completion line wins over the first 'Loaded' line.
WITH l AS (SELECT * FROM run_log_lines WHERE role = 'producer' AND kind = 'log'),
done AS (
  SELECT run_id, arg_min(line, line_no) AS line FROM l
  WHERE regexp_matches(line, 'Replay complete: (\d+) events in (\d+(?:\.\d+)?)s  avg (\d+(?:\.\d+)?) eps')
  GROUP BY run_id),
loaded AS (
  SELECT run_id, arg_min(line, line_no) AS line FROM l
  WHERE regexp_matches(line, 'Loaded (\d+) events') GROUP BY run_id),
runs AS (SELECT DISTINCT run_id FROM l)
SELECT r.run_id,
  coalesce(TRY_CAST(regexp_extract(d.line, 'Replay complete: (\d+) events in (\d+(?:\.\d+)?)s  avg (\d+(?:\.\d+)?) eps', 1) AS BIGINT),
           TRY_CAST(regexp_extract(o.line, 'Loaded (\d+) events', 1) AS BIGINT)) AS input_events,
  TRY_CAST(regexp_extract(d.line, 'Replay complete: (\d+) events in (\d+(?:\.\d+)?)s  avg (\d+(?:\.\d+)?) eps', 2) AS DOUBLE) AS duration_seconds,
  TRY_CAST(regexp_extract(d.line, 'Replay complete: (\d+) events in (\d+(?:\.\d+)?)s  avg (\d+(?:\.\d+)?) eps', 3) AS DOUBLE) AS throughput_eps
FROM runs r LEFT JOIN done d ON r.run_id = d.run_id LEFT JOIN loaded o ON r.run_id = o.run_id
