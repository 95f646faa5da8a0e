-- The last known position and the name of each device.
WITH status AS (
    SELECT _batch, _index, _synced, device.id AS device_id, date_time, latitude, longitude,
        is_device_communicating, speed
    FROM device_status
),
devices AS (
    SELECT * FROM fleet_registry WHERE entity = 'Device'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
)
SELECT device_id, _batch, date_time, latitude, longitude, speed, is_device_communicating AS is_communicating,
    name AS device_name
FROM status LEFT JOIN devices ON id = device_id
WHERE _batch IS NOT NULL AND device_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _batch DESC, _index DESC) = 1
