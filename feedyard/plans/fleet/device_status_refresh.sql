-- The newest device status snapshot.
WITH status AS (
    SELECT _batch, _index, _synced, device.id AS device_id, date_time, latitude, longitude,
        is_device_communicating, speed
    FROM device_status
)
SELECT * FROM status WHERE _batch = (SELECT max(_batch) FROM status)
