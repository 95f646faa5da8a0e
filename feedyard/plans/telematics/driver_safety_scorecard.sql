-- Each driver's totals over the last reading of every record.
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
records AS (
    SELECT * FROM event_readings
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY _synced DESC) = 1
)
SELECT driver_id,
    count(*) FILTER (entity = 'Trip') AS trips,
    coalesce(sum(detail.distance_km) FILTER (entity = 'Trip'), 0) AS distance_km,
    count(*) FILTER (entity = 'ExceptionEvent'
        AND rule_id IN ('RulePostedSpeedingId', 'RuleHarshBrakingId', 'RuleHarshCorneringId', 'RuleSeatbeltId',
        'RuleJackrabbitStartsId', 'custom1', 'custom2', 'custom3')) AS exceptions,
    count(*) FILTER (entity = 'DutyStatusViolation') AS violations,
    coalesce(sum(len(detail.defects)) FILTER (entity = 'DVIRLog'), 0)::BIGINT AS defects,
    CASE WHEN distance_km > 0 THEN 100 * exceptions / distance_km END AS exceptions_per_100km
FROM records
WHERE driver_id <> 'UnknownDriverId'
GROUP BY driver_id
