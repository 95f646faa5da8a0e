-- Whether the sync can keep each existing contact current.
WITH contacts AS (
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
    SELECT *, id || '-Standard' AS guid, false AS executive FROM staff_rows WHERE id IS NOT NULL AND active_employee
    UNION ALL
    SELECT *, id || '-Exec', true FROM staff_rows WHERE id IS NOT NULL AND active_employee IS NOT NULL
),
owned AS (
    SELECT resource_name, count(*) AS owned_count FROM owners WHERE guid IN (SELECT guid FROM wanted) GROUP BY ALL
),
carried AS (
    SELECT resource_name, count(DISTINCT guid) AS guids, bool_or(guid IN (SELECT guid FROM wanted)) AS is_wanted
    FROM tags WHERE guid IS NOT NULL GROUP BY resource_name
)
SELECT DISTINCT resource_name, coalesce(guids, 0)::INT AS guid_count,
    CASE
        WHEN guids IS NULL THEN 'untagged' WHEN NOT is_wanted THEN 'unwanted'
        WHEN owned_count IS NULL THEN 'duplicate' WHEN owned_count > 1 THEN 'merged' ELSE 'ok'
    END AS finding
FROM contacts LEFT JOIN carried USING (resource_name) LEFT JOIN owned USING (resource_name)
