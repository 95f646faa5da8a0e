-- Stated member counts against links to current profiles.
WITH profiles AS (
    SELECT * FROM (
        SELECT * FROM profile_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE id <> 'test-account' AND NOT _deleted
),
live_groups AS (
    SELECT * FROM (
        SELECT * FROM group_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE NOT _deleted
)
SELECT g.id AS group_id, title, member_count AS stated_count,
    count(DISTINCT p.id) AS linked_count,
    count(DISTINCT p.id) FILTER (user_status = 'active') AS active_count,
    linked_count - member_count AS difference
FROM live_groups AS g
LEFT JOIN profile_groups AS link ON link.group_id = g.id
LEFT JOIN profiles AS p ON p.id = link.profile_id
GROUP BY g.id, title, member_count
