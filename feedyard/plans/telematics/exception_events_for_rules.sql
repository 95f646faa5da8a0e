-- Known drivers' exceptions to the watched rules since 21 October 2024.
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
SELECT id, rule_id, driver_id, device_id, date_time, detail.ended_at AS ended_at, _synced
FROM event_readings
WHERE entity = 'ExceptionEvent' AND date_time >= '2024-10-21'
    AND json_type(TRY_CAST(driver AS JSON)) = 'OBJECT' AND driver_id IS DISTINCT FROM 'UnknownDriverId'
    AND rule_id IN ('RulePostedSpeedingId', 'RuleHarshBrakingId', 'RuleHarshCorneringId', 'RuleSeatbeltId',
        'RuleJackrabbitStartsId', 'custom1', 'custom2', 'custom3')
