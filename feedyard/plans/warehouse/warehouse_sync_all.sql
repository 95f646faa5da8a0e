-- The size and freshness of the five synced tables.
WITH profiles AS (
    SELECT * FROM (
        SELECT * FROM profile_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE id <> 'test-account' AND NOT _deleted
),
newest_groups AS (
    SELECT * FROM group_log
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
),
first_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT min(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
last_recent AS (
    SELECT * FROM timeoff_staging WHERE feed = 'recent'
        AND _batch = (SELECT max(_batch) FROM timeoff_staging WHERE feed = 'recent')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
merged AS (
    SELECT * FROM last_recent
    UNION ALL
    SELECT * FROM first_report ANTI JOIN last_recent USING (record_id)
)
SELECT 'profile' AS table_name, count(*) AS row_count, max(_synced) AS last_synced FROM profiles
UNION ALL SELECT 'group_data', count(*), max(_synced) FROM newest_groups
UNION ALL SELECT 'profile_group', count(*), max(_synced) FROM profile_groups
UNION ALL SELECT 'time_off_event', count(*), max(_synced) FROM merged
UNION ALL SELECT 'device_status', count(*), max(_synced) FROM device_status
    WHERE _batch = (SELECT max(_batch) FROM device_status)
