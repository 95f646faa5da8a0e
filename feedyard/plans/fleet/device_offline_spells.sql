-- The runs of readings in which a device was not communicating.
WITH status AS (
    SELECT _batch, _index, _synced, device.id AS device_id, date_time, latitude, longitude,
        is_device_communicating, speed
    FROM device_status
),
readings AS (
    SELECT * FROM status WHERE device_id IS NOT NULL AND _batch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, _batch ORDER BY _index DESC) = 1
),
runs AS (
    SELECT *, max(_batch) OVER (PARTITION BY device_id) AS final_batch,
        row_number() OVER (PARTITION BY device_id ORDER BY _batch)
            - row_number() OVER (PARTITION BY device_id, is_device_communicating ORDER BY _batch) AS run
    FROM readings
)
SELECT device_id, min(_batch) AS first_batch, max(_batch) AS last_batch, count(*) AS readings,
    max(_batch) = final_batch AS still_offline
FROM runs
WHERE NOT is_device_communicating
GROUP BY device_id, run, final_batch
