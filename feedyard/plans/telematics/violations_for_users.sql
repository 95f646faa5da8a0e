-- Two weeks of the listed users' violations.
WITH event_readings AS (
    SELECT *,
        CASE json_type(TRY_CAST(driver AS JSON))
            WHEN 'OBJECT' THEN driver ->> '$.id' WHEN 'VARCHAR' THEN driver ->> '$'
        END AS driver_id,
        CASE json_type(TRY_CAST(device AS JSON))
            WHEN 'OBJECT' THEN device ->> '$.id' WHEN 'VARCHAR' THEN device ->> '$'
        END AS device_id
    FROM fleet_events
)
SELECT id, driver_id AS user_id, date_time, detail.category AS category, _synced
FROM event_readings
WHERE entity = 'DutyStatusViolation' AND date_time BETWEEN '2024-10-21' AND '2024-11-04'
    AND driver_id IN (SELECT id FROM fleet_registry WHERE entity = 'User')
