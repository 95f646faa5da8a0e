-- The trips and inspections of known drivers.
WITH event_readings AS (
    SELECT *,
        CASE json_type(TRY_CAST(driver AS JSON))
            WHEN 'OBJECT' THEN driver ->> '$.id' WHEN 'VARCHAR' THEN driver ->> '$'
        END AS driver_id,
        CASE json_type(TRY_CAST(device AS JSON))
            WHEN 'OBJECT' THEN device ->> '$.id' WHEN 'VARCHAR' THEN device ->> '$'
        END AS device_id
    FROM fleet_events
)
SELECT entity, id, driver_id, device_id, date_time, detail.distance_km AS distance_km, _synced
FROM event_readings
WHERE entity IN ('Trip', 'DVIRLog')
    AND json_type(TRY_CAST(driver AS JSON)) = 'OBJECT' AND driver_id IS DISTINCT FROM 'UnknownDriverId'
