-- The last day's duty changes and all users.
WITH readings AS (
    SELECT *,
        CASE json_type(TRY_CAST(driver AS JSON))
            WHEN 'OBJECT' THEN driver ->> '$.id' WHEN 'VARCHAR' THEN driver ->> '$'
        END AS driver_id,
        CASE json_type(TRY_CAST(device AS JSON))
            WHEN 'OBJECT' THEN device ->> '$.id' WHEN 'VARCHAR' THEN device ->> '$'
        END AS device_id
    FROM duty_logs
)
SELECT 'duty_log' AS table_name, driver_id, id AS log_id,
    strftime(timezone('America/Toronto', timezone('UTC', date_time)), '%Y-%m-%d %I:%M:%S %p') AS log_datetime_local,
    status AS device_status, NULL AS full_name, NULL AS guid
FROM readings WHERE event_type = 1 AND date_time >= '2024-11-03'
UNION ALL
SELECT 'driver', id, NULL, NULL, NULL, first_name || ' ' || last_name, employee_no
FROM fleet_registry WHERE entity = 'User'
