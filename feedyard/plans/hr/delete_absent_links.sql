-- The links not known to point at a group that is gone.
WITH live_groups AS (
    SELECT * FROM (
        SELECT * FROM group_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE NOT _deleted
)
SELECT * FROM profile_groups WHERE (group_id NOT IN (SELECT id FROM live_groups)) IS NOT TRUE
