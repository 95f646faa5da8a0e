-- Each exception with the duty change in force.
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
changes AS (
    SELECT * FROM logs
    WHERE event_type = 1 AND log_state = 'Active' AND date_time IS NOT NULL AND driver_id <> 'UnknownDriverId'
),
final_changes AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY driver_id, date_time ORDER BY id DESC) = 1
),
event_readings AS (
    SELECT *,
        CASE json_type(TRY_CAST(driver AS JSON))
            WHEN 'OBJECT' THEN driver ->> '$.id' WHEN 'VARCHAR' THEN driver ->> '$'
        END AS driver_id,
        CASE json_type(TRY_CAST(device AS JSON))
            WHEN 'OBJECT' THEN device ->> '$.id' WHEN 'VARCHAR' THEN device ->> '$'
        END AS device_id
    FROM fleet_events
),
records AS (
    SELECT * FROM event_readings
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY _synced DESC) = 1
)
SELECT e.id AS event_id, rule_id, e.date_time, e.driver_id,
    c.id AS log_id, c.status AS duty_status, c.date_time AS status_since
FROM records AS e
ASOF LEFT JOIN final_changes AS c ON e.driver_id = c.driver_id AND e.date_time >= c.date_time
WHERE entity = 'ExceptionEvent'
