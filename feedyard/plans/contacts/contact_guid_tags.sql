-- The GUID tags of the existing contacts.
WITH contacts AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(connections, 1)::INT AS entry_no, unnest(connections) AS entry FROM api_pages)
)
SELECT page_id, entry_no, tag_no, tag.value AS guid, resource_name, etag
FROM (SELECT *, generate_subscripts(user_defined, 1)::INT AS tag_no, unnest(user_defined) AS tag FROM contacts)
WHERE tag.key = 'GUID'
