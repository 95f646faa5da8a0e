-- The last reading of each trip, exception, inspection and violation, with the defects of the inspections.
WITH records AS (
    SELECT * FROM fleet_events WHERE entity IN ('Trip', 'ExceptionEvent', 'DVIRLog', 'DutyStatusViolation')
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY _synced DESC) = 1
),
defects AS (
    SELECT entity, id, generate_subscripts(detail.defects, 1)::INT AS defect_no, unnest(detail.defects) AS defect
    FROM records WHERE entity = 'DVIRLog'
)
SELECT entity, id, coalesce(defect_no, 0) AS defect_no,
    CASE json_type(TRY_CAST(driver AS JSON))
        WHEN 'OBJECT' THEN driver ->> '$.id' WHEN 'VARCHAR' THEN driver ->> '$'
    END AS driver_id,
    CASE json_type(TRY_CAST(device AS JSON))
        WHEN 'OBJECT' THEN device ->> '$.id' WHEN 'VARCHAR' THEN device ->> '$'
    END AS device_id,
    date_time, rule_id, detail.ended_at, detail.distance_km, detail.category, detail.due_date, _synced,
    defect.component, defect.remark, defect.repaired_at
FROM records LEFT JOIN (SELECT * FROM defects WHERE defect IS NOT NULL) USING (entity, id)
