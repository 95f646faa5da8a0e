-- The records that one telematics batch lands.
WITH event_readings AS (
    SELECT *,
        CASE json_type(TRY_CAST(driver AS JSON))
            WHEN 'OBJECT' THEN driver ->> '$.id' WHEN 'VARCHAR' THEN driver ->> '$'
        END AS driver_id,
        CASE json_type(TRY_CAST(device AS JSON))
            WHEN 'OBJECT' THEN device ->> '$.id' WHEN 'VARCHAR' THEN device ->> '$'
        END AS device_id
    FROM fleet_events
),
recent AS (
    SELECT *, json_type(TRY_CAST(driver AS JSON)) = 'OBJECT' AND driver_id IS DISTINCT FROM 'UnknownDriverId' AS is_known
    FROM event_readings WHERE date_time >= '2024-11-03 20:00'
),
landed AS (
    SELECT entity, id AS record_id, driver_id, date_time FROM recent
    WHERE entity IN ('Trip', 'DVIRLog') AND date_time <= '2024-11-04' AND is_known
        OR entity = 'DutyStatusViolation' AND date_time <= '2024-11-04'
            AND driver_id IN (SELECT id FROM fleet_registry WHERE entity = 'User')
        OR entity = 'ExceptionEvent' AND is_known
            AND rule_id IN ('RulePostedSpeedingId', 'RuleHarshBrakingId', 'RuleHarshCorneringId', 'RuleSeatbeltId',
            'RuleJackrabbitStartsId', 'custom1', 'custom2', 'custom3')
    UNION ALL
    SELECT entity, id, NULL, updated_at FROM fleet_registry
    WHERE entity IN ('User', 'Device') AND updated_at BETWEEN '2024-11-02 12:00' AND '2024-11-04'
    UNION ALL
    SELECT 'DeviceStatusInfo', device.id, NULL, date_time FROM device_status
    WHERE _batch = (SELECT max(_batch) FROM device_status)
)
SELECT entity, record_id, driver_id,
    replace(strftime(date_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || '+00:00' AS record_time
FROM landed
