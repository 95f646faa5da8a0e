-- The position and name of each device in the newest snapshot.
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
),
devices AS (
    SELECT * FROM fleet_registry WHERE entity = 'Device'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
)
SELECT device_id, latitude, longitude, is_device_communicating AS is_communicating, speed, name AS device_name,
    CASE WHEN device_id IN (SELECT device_id FROM earlier) THEN 'update' ELSE 'insert' END AS last_action
FROM positions LEFT JOIN devices ON id = device_id
