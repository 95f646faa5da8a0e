-- The contact changes for the nested HR profiles.
WITH profile_entries AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(profiles, 1)::INT AS entry_no, unnest(profiles) AS entry FROM api_pages)
),
contacts AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(connections, 1)::INT AS entry_no, unnest(connections) AS entry FROM api_pages)
),
tags AS (
    SELECT page_id, entry_no, tag_no, tag.value AS guid, resource_name, etag
    FROM (SELECT *, generate_subscripts(user_defined, 1)::INT AS tag_no, unnest(user_defined) AS tag FROM contacts)
    WHERE tag.key = 'GUID'
),
owners AS (
    SELECT * FROM tags WHERE guid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY guid ORDER BY page_id, entry_no) = 1
),
wanted AS (
    SELECT *, id || '-Standard' AS guid, false AS executive FROM profile_entries WHERE id IS NOT NULL AND user_status = 'active'
    UNION ALL
    SELECT *, id || '-Exec', true FROM profile_entries WHERE id IS NOT NULL AND user_status IN ('active', 'inactive')
),
stale AS (
    SELECT DISTINCT resource_name FROM tags
    WHERE replace(guid, '-Standard', '') IN (SELECT id FROM profile_entries WHERE user_status = 'inactive' AND id NOT LIKE '%999-999-999%')
)
SELECT CASE WHEN resource_name IS NULL THEN 'create' ELSE 'update' END AS action, guid, resource_name, etag,
    coalesce(nullif(preferred_name, ''), first_name) || ' ' || last_name AS display_name
FROM wanted LEFT JOIN owners USING (guid)
QUALIFY resource_name IS NULL
    OR row_number() OVER (PARTITION BY resource_name ORDER BY wanted.page_id DESC, wanted.entry_no DESC, executive DESC) = 1
UNION ALL BY NAME
SELECT 'delete' AS action, resource_name FROM stale
