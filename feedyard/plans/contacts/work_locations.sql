-- Each profile's work locations in order, and the last of them.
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
)
SELECT page_id, entry_no, id, coalesce(located.locations, []) AS locations, located.locations[-1] AS location
FROM profile_entries LEFT JOIN located USING (page_id, entry_no)
