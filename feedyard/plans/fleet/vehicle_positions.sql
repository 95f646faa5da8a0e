-- Each vehicle with the position of the device that bears its name.
WITH status AS (
    SELECT _batch, _index, _synced, device.id AS device_id, date_time, latitude, longitude,
        is_device_communicating, speed
    FROM device_status
),
positions AS (
    SELECT * FROM status WHERE device_id IS NOT NULL AND _batch = (SELECT max(_batch) FROM status)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _index DESC) = 1
),
devices AS (
    SELECT * FROM fleet_registry WHERE entity = 'Device'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
)
SELECT vehicles.id AS vehicle_id, vehicles.name AS vehicle_name,
    CASE WHEN json_type(TRY_CAST(specs AS JSON), '$.body_subtype') IN ('VARCHAR')
        THEN specs ->> '$.body_subtype' END AS body_subtype,
    devices.id AS device_id, latitude, longitude, speed, is_device_communicating AS is_communicating
FROM vehicles
LEFT JOIN devices
    ON nullif(translate(trim(vehicles.name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
     = nullif(translate(trim(devices.name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
LEFT JOIN positions ON positions.device_id = devices.id
QUALIFY row_number() OVER (PARTITION BY vehicles.id ORDER BY record_no DESC) = 1
