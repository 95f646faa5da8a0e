-- Every user row, loaded or rejected.
WITH flat AS (
    SELECT record_no, id AS driver_id, first_name || ' ' || last_name AS full_name, first_name, last_name,
        employee_no AS guid, license_number, name AS email, is_driver,
        list_max(list_transform([id, full_name, first_name, last_name, guid, license_number, name], lambda t: length(t)))
            > 255 AS too_long
    FROM fleet_registry WHERE entity = 'User'
)
SELECT * EXCLUDE (too_long),
    CASE
        WHEN too_long THEN 'too_long'
        WHEN row_number() OVER (PARTITION BY driver_id, too_long ORDER BY record_no) > 1 THEN 'duplicate_id'
    END AS reject_reason
FROM flat
