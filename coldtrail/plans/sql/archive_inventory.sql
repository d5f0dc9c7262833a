-- Per run: data files (base name not empty, not starting with '_' or '.') in each archive kind.
WITH f AS (
  SELECT regexp_extract(path, '/runs/([^/]+)/([^/]+)/', 1) AS run_id,
         regexp_extract(path, '/runs/([^/]+)/([^/]+)/', 2) AS kind,
         regexp_extract(path, '[^/]*$') AS base
  FROM archive_listing WHERE regexp_matches(path, '/runs/([^/]+)/([^/]+)/')),
d AS (SELECT *, base <> '' AND NOT starts_with(base, '_') AND NOT starts_with(base, '.') AS data FROM f)
SELECT run_id,
  CAST(count(*) FILTER (WHERE data AND kind = 'processed') AS BIGINT) AS processed_files,
  CAST(count(*) FILTER (WHERE data AND kind = 'quarantine') AS BIGINT) AS quarantine_files,
  CAST(count(*) FILTER (WHERE data AND kind = 'breach_windows') AS BIGINT) AS window_files
FROM d GROUP BY run_id
