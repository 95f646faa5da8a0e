-- The flat vehicle table.
SELECT id AS vehicle_id, name AS vehicle_name, vehicle_status_id, type_name, group_name,
    TRY_CAST(CASE WHEN json_type(TRY_CAST(driver AS JSON), '$.id') IN ('BIGINT', 'UBIGINT')
        THEN driver ->> '$.id' END AS BIGINT) AS assigned_operator_id,
    CASE WHEN json_type(TRY_CAST(specs AS JSON), '$.transmission_type') IN ('VARCHAR')
        THEN specs ->> '$.transmission_type' END AS transmission_type,
    CASE WHEN json_type(TRY_CAST(specs AS JSON), '$.body_subtype') IN ('VARCHAR')
        THEN specs ->> '$.body_subtype' END AS body_subtype,
    model_year,
    CASE WHEN json_type(TRY_CAST(custom_fields AS JSON), '$.has_mods_containers') IN ('VARCHAR', 'BOOLEAN')
        THEN custom_fields ->> '$.has_mods_containers' END AS has_mods
FROM vehicles
