-- The parsed family of each staff row, or its raw text.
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
)
SELECT row_no, id, family, CASE WHEN family IS NULL THEN family_info END AS bad_text FROM families
