-- The current row of each duty log.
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
)
SELECT id AS log_id, driver_id, device_id, status AS device_status, date_time AS log_datetime_utc,
    strftime(timezone('America/Toronto', timezone('UTC', date_time)), '%Y-%m-%d %I:%M:%S %p') AS log_datetime_local,
    log_version, _synced
FROM logs
