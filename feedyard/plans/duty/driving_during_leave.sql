-- Approved leaves with driving logged on their days.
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
last_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT max(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
)
SELECT record_id, driver_id, leave_start, leave_end,
    count(*) AS driving_logs, min(date_time) AS first_log, max(date_time) AS last_log
FROM last_report
JOIN users
    ON nullif(translate(trim(employee_no, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
     = nullif(translate(trim(guid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
JOIN logs ON driver_id = users.id
WHERE approved AND status = 'D' AND log_state = 'Active'
    AND timezone('America/Toronto', timezone('UTC', date_time))::DATE BETWEEN leave_start AND leave_end
GROUP BY ALL
