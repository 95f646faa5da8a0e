-- Each profile's named family slots as a list.
WITH profile_entries AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(profiles, 1)::INT AS entry_no, unnest(profiles) AS entry FROM api_pages)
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
)
SELECT page_id, entry_no, id, relations FROM related
