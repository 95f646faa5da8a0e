-- Elapsed hours per driver, local day and kind of status.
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
spans AS (
    SELECT driver_id, status, date_time AS began,
        lead(date_time) OVER (PARTITION BY driver_id ORDER BY date_time, id) AS ended
    FROM changes
),
days AS (
    SELECT *,
        unnest(generate_series(
            timezone('America/Toronto', timezone('UTC', began))::DATE,
            timezone('America/Toronto', timezone('UTC', ended))::DATE,
            INTERVAL 1 DAY
        )) AS midnight
    FROM spans WHERE status IN ('D', 'ON', 'OFF', 'SB')
),
pieces AS (
    SELECT *,
        least(epoch_us(ended), epoch_us(timezone('America/Toronto', midnight + INTERVAL 1 DAY)))
            - greatest(epoch_us(began), epoch_us(timezone('America/Toronto', midnight))) AS micros
    FROM days
)
SELECT driver_id, midnight::DATE AS local_day,
    coalesce(sum(micros) FILTER (status = 'D'), 0) / 3.6e9 AS driving_hours,
    coalesce(sum(micros) FILTER (status = 'ON'), 0) / 3.6e9 AS on_duty_hours,
    coalesce(sum(micros) FILTER (status IN ('OFF', 'SB')), 0) / 3.6e9 AS rest_hours
FROM pieces
WHERE micros > 0
GROUP BY ALL
