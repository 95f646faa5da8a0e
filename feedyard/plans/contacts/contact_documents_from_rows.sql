-- The contacts of the flat staff rows.
WITH elements AS (
    SELECT *,
        CASE WHEN json_type(TRY_CAST(family_info AS JSON)) = 'ARRAY' THEN json_extract(family_info, '$[*]') END AS items
    FROM staff_rows
),
families AS (
    SELECT *,
        CASE WHEN len(list_filter(items, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0 THEN
            list_transform(items, lambda e: {
                'person': CASE WHEN json_type(e, '$.person') = 'VARCHAR' THEN e ->> '$.person' END,
                'type': CASE WHEN json_type(e, '$.type') = 'VARCHAR' THEN e ->> '$.type' END
            })
        END AS family
    FROM elements
),
wanted AS (
    SELECT *, id || '-Standard' AS guid, false AS executive FROM families WHERE id IS NOT NULL AND active_employee
    UNION ALL
    SELECT *, id || '-Exec', true FROM families WHERE id IS NOT NULL AND active_employee IS NOT NULL
)
SELECT row_no, guid, first_name AS given_name, last_name AS family_name, full_name AS display_name,
    CASE WHEN group_name <> '' THEN {'name': 'Example Haulage', 'title': job_title, 'department': group_name} END
        AS organization,
    CASE WHEN executive THEN 'contactGroups/executive' ELSE 'contactGroups/standard' END AS membership,
    [{'key': 'work_location', 'value': group_name}, {'key': 'GUID', 'value': guid}] AS tags,
    list_filter([
        CASE WHEN email <> '' THEN {'type': 'primary', 'value': email} END,
        CASE WHEN executive AND personal_email <> '' THEN {'type': 'personal', 'value': personal_email} END
    ], lambda e: e IS NOT NULL) AS emails,
    list_filter([
        CASE WHEN mobile_phone <> '' THEN {'type': 'mobile', 'value': mobile_phone} END,
        CASE WHEN office_direct_dial <> '' THEN {'type': 'Office', 'value': office_direct_dial} END,
        CASE WHEN executive AND home_phone <> '' THEN {'type': 'home', 'value': home_phone} END
    ], lambda e: e IS NOT NULL) AS phones,
    CASE WHEN executive THEN dob END AS birthday,
    CASE WHEN executive AND streetaddress <> '' THEN {
        'city': city, 'street_address': streetaddress, 'postal_code': postalcode,
        'country_code': countrycode, 'region': region
    } END AS address,
    CASE WHEN executive THEN family END AS relations
FROM wanted
