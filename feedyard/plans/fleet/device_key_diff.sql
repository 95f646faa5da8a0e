-- The action for each device between the last two snapshots.
WITH status AS (
    SELECT _batch, _index, _synced, device.id AS device_id, date_time, latitude, longitude,
        is_device_communicating, speed
    FROM device_status
),
positions AS (
    SELECT * FROM status WHERE device_id IS NOT NULL AND _batch = (SELECT max(_batch) FROM status)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _index DESC) = 1
),
earlier AS (
    SELECT DISTINCT device_id FROM status
    WHERE device_id IS NOT NULL
        AND _batch = (SELECT max(_batch) FROM status WHERE _batch < (SELECT max(_batch) FROM status))
)
SELECT device_id,
    CASE WHEN earlier.device_id IS NULL THEN 'insert' WHEN positions.device_id IS NULL THEN 'delete' ELSE 'update' END
        AS action
FROM positions FULL JOIN earlier USING (device_id)
