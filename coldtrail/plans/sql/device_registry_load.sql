-- Distinct registry rows; a device id with several distinct rows is rejected.
WITH d AS (SELECT DISTINCT * FROM device_registry),
n AS (SELECT device_id, count(*) AS c FROM d GROUP BY device_id)
SELECT d.device_id, facility_id, facility_name, district, state, min_temp_c, max_temp_c, storage_type,
       CASE WHEN n.c = 1 THEN 'loaded' ELSE 'rejected_repeated_key' END AS status
FROM d JOIN n ON d.device_id = n.device_id
