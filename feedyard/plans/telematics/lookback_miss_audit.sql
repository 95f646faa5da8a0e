-- Per entity and day, the records that first landed after their lookback window.
WITH first_readings AS (
    SELECT entity, date_time, _synced, INTERVAL 4 HOUR AS lookback FROM fleet_events
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY _synced) = 1
    UNION ALL
    SELECT 'DutyStatusLog', date_time, _synced, INTERVAL 24 HOUR FROM duty_logs
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced, log_version) = 1
)
SELECT entity, date_time::DATE AS event_day, count(*) AS record_count,
    count(*) FILTER (_synced > date_time + lookback) AS missed_count,
    floor(max(epoch_us(_synced) - epoch_us(date_time)) / 1e6)::BIGINT AS max_delay_seconds
FROM first_readings
WHERE date_time IS NOT NULL
GROUP BY ALL
