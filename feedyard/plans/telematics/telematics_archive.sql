WITH readings AS (
    SELECT 'DutyStatusLog' AS entity, id, date_time, _synced FROM duty_logs
    UNION ALL
    SELECT entity, id, date_time, _synced
    FROM fleet_events
    WHERE entity IN ('Trip', 'DVIRLog', 'ExceptionEvent', 'DutyStatusViolation')
)
SELECT entity,
       date_time::DATE AS event_day,
       (CASE WHEN _synced < '2024-10-28' THEN 1 WHEN _synced < '2024-11-04' THEN 2 ELSE 3 END)::BIGINT AS _batch,
       count(*) AS row_count,
       count(DISTINCT id) AS id_count,
       count(*) FILTER (
           CASE entity
               WHEN 'DutyStatusLog' THEN date_time >= '2024-10-31'
               WHEN 'ExceptionEvent' THEN date_time >= '2024-11-03 20:00:00'
               ELSE date_time BETWEEN '2024-11-03 20:00:00' AND '2024-11-04'
           END
       ) AS window_rows
FROM readings
GROUP BY ALL
