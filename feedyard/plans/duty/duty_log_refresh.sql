-- The flat duty logs of the last four days.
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
SELECT driver_id, id AS log_id,
    strftime(timezone('America/Toronto', timezone('UTC', date_time)), '%Y-%m-%d %I:%M:%S %p') AS log_datetime_local,
    date_time AS log_datetime_utc, device_id, status AS device_status, origin AS log_origin, log_state,
    malfunction AS log_malfunction, log_version, log_sequence, event_record_status AS log_event_record_status,
    event_code AS log_event_code, event_type AS log_event_type, deferral_status AS log_deferral_status,
    deferral_minutes AS log_deferral_minutes, is_ignored AS log_is_ignored,
    event_check_sum AS log_event_check_sum, is_transitioning AS log_is_transitioning
FROM readings
WHERE date_time >= '2024-10-31'
