-- The current logs with driver and device names.
WITH readings AS (
    SELECT *,
        CASE json_type(TRY_CAST(driver AS JSON))
            WHEN 'OBJECT' THEN driver ->> '$.id' WHEN 'VARCHAR' THEN driver ->> '$'
        END AS driver_id,
        CASE json_type(TRY_CAST(device AS JSON))
            WHEN 'OBJECT' THEN device ->> '$.id' WHEN 'VARCHAR' THEN device ->> '$'
        END AS device_id
    FROM duty_logs
),
logs AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY log_version DESC, _synced DESC) = 1
),
users AS (
    SELECT * FROM fleet_registry WHERE entity = 'User'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
),
devices AS (
    SELECT * FROM fleet_registry WHERE entity = 'Device'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
)
SELECT logs.id AS log_id, date_time, status, driver_id, users.first_name || ' ' || users.last_name AS driver_name,
    users.employee_no AS guid, device_id, devices.name AS device_name
FROM logs LEFT JOIN users ON users.id = driver_id LEFT JOIN devices ON devices.id = device_id
