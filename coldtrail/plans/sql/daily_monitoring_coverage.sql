-- Per day and facility: registered and silent devices, device hours with a reading, and their share of all device hours.
{readings},
days AS (SELECT unnest(generate_series(CAST(min("timestamp") AS DATE), CAST(max("timestamp") AS DATE), INTERVAL 1 DAY))::DATE AS event_date
         FROM sensor_messages),
registered AS (SELECT facility_id, count(*) AS registered_devices FROM lookup GROUP BY facility_id),
hours AS (SELECT facility_id, CAST(event_ts AS DATE) AS event_date, count(DISTINCT device_id) AS reporting,
            count(DISTINCT (device_id, epoch_us(event_ts) // 3600000000)) AS covered FROM processed GROUP BY ALL),
counted AS (SELECT d.event_date, r.facility_id, registered_devices, registered_devices - coalesce(reporting, 0) AS silent_devices,
              coalesce(covered, 0) AS covered_hours
            FROM days d CROSS JOIN registered r LEFT JOIN hours h ON h.facility_id = r.facility_id AND h.event_date = d.event_date)
SELECT *, round_even(100.0::DOUBLE * covered_hours / (24 * registered_devices) , 2) AS coverage_pct FROM counted
