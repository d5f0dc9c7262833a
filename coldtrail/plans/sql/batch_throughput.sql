-- Per recorded batch: duration, device states per second and processed events per second.
SELECT run_id, role, process_started_at, batch_id, duration_seconds,
       CASE WHEN states_written = 0 OR duration_seconds = 0 THEN 0.0
            ELSE states_written / duration_seconds END AS states_per_second,
       CASE WHEN processed_count = 0 OR duration_seconds = 0 THEN 0.0
            ELSE processed_count / duration_seconds END AS events_per_second
FROM batch_records
