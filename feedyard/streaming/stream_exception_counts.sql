-- Distinct watched exceptions per rule and hour.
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
SELECT rule_id, date_trunc('hour', date_time) AS hour_start, count(DISTINCT id) AS event_count
FROM event_readings
WHERE entity = 'ExceptionEvent' AND date_time IS NOT NULL
    AND json_type(TRY_CAST(driver AS JSON)) = 'OBJECT' AND driver_id IS DISTINCT FROM 'UnknownDriverId'
    AND rule_id IN ('RulePostedSpeedingId', 'RuleHarshBrakingId', 'RuleHarshCorneringId', 'RuleSeatbeltId',
        'RuleJackrabbitStartsId', 'custom1', 'custom2', 'custom3')
GROUP BY ALL
