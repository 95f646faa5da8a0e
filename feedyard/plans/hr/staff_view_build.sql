-- Current profiles by work location.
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
),
placements AS (
    SELECT DISTINCT profile_id, group_id, title
    FROM profile_groups JOIN live_groups ON group_id = id
    WHERE group_type_id = 'gt-location'
)
SELECT id, group_id, title AS group_name,
    CASE user_status WHEN 'active' THEN true WHEN 'inactive' THEN false END AS active_employee,
    full_name, email, job_id
FROM profiles LEFT JOIN placements ON profile_id = id
