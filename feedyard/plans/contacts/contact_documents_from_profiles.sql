-- The contacts of the nested HR profiles.
WITH profile_entries AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(profiles, 1)::INT AS entry_no, unnest(profiles) AS entry FROM api_pages)
),
group_entries AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(hr_groups, 1)::INT AS entry_no, unnest(hr_groups) AS entry FROM api_pages)
),
located AS (
    SELECT page_id, entry_no, list(link.name ORDER BY place) AS locations
    FROM (
        SELECT page_id, entry_no, generate_subscripts(links.groups, 1) AS place, unnest(links.groups) AS link
        FROM profile_entries
    )
    WHERE link.id IN (SELECT id FROM group_entries WHERE links.group_type = 'gt-location')
    GROUP BY ALL
),
related AS (
    SELECT *,
        list_transform(
            list_filter(list_zip(
                [name_1, name_2, name_3, name_4, name_5, name_6, name_7, name_8, name_9, name_10],
                [family_relation_1, family_relation_2, family_relation_3, family_relation_4, family_relation_5,
                 family_relation_6, family_relation_7, family_relation_8, family_relation_9, family_relation_10]
            ), lambda slot: slot[1] <> ''),
            lambda slot: {'person': slot[1], 'type': coalesce(array_to_string(slot[2], ','), '')}
        ) AS relations
    FROM profile_entries
),
wanted AS (
    SELECT *, id || '-Standard' AS guid, false AS executive FROM related WHERE id IS NOT NULL AND user_status = 'active'
    UNION ALL
    SELECT *, id || '-Exec', true FROM related WHERE id IS NOT NULL AND user_status IN ('active', 'inactive')
)
SELECT page_id, entry_no, guid, coalesce(nullif(preferred_name, ''), first_name) AS given_name, last_name AS family_name,
    given_name || ' ' || last_name AS display_name, job_title.title AS title, locations[-1] AS location,
    list_filter([
        CASE WHEN true THEN {'type': 'primary', 'value': email} END,
        CASE WHEN executive AND personal_email <> '' THEN {'type': 'personal', 'value': personal_email} END
    ], lambda e: e IS NOT NULL) AS emails,
    list_filter([
        CASE WHEN user_status = 'active' THEN {'type': 'mobile', 'value': mobile_phone} END,
        CASE WHEN office_direct_dial <> '' THEN {'type': 'Office', 'value': office_direct_dial} END,
        CASE WHEN executive AND home_phone <> '' THEN {'type': 'home', 'value': home_phone} END
    ], lambda e: e IS NOT NULL) AS phones,
    CASE WHEN executive AND regexp_full_match(dob, '\d{4}-\d\d?-\d\d?') THEN TRY_CAST(dob AS DATE) END AS birthday,
    CASE WHEN executive THEN {
        'city': home.city, 'street_address': home.address1, 'postal_code': home.zip,
        'country_code': home.country_id, 'region': home.state_id
    } END AS address,
    CASE WHEN executive THEN relations END AS relations
FROM wanted LEFT JOIN located USING (page_id, entry_no)
