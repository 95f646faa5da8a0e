-- The log rows from the oldest current profile on.
WITH profiles AS (
    SELECT * FROM (
        SELECT * FROM profile_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE id <> 'test-account' AND NOT _deleted
)
SELECT id, _synced, _index, _deleted, user_status
FROM profile_log
WHERE (_synced < (SELECT min(_synced) FROM profiles)) IS NOT TRUE
