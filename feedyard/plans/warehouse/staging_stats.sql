-- The figures of each batch staging table.
SELECT 'timeoff_recent' AS staging_name, count(*) AS row_count, count(DISTINCT _batch) AS batch_count,
    max(_batch) AS max_batch, min(_synced) AS min_synced
FROM timeoff_staging WHERE feed = 'recent'
UNION ALL
SELECT 'timeoff_full', count(*), count(DISTINCT _batch), max(_batch), min(_synced)
FROM timeoff_staging WHERE feed = 'full'
UNION ALL
SELECT 'group_log', count(*), count(DISTINCT _batch), max(_batch), min(_synced) FROM group_log
UNION ALL
SELECT 'device_status', count(*), count(DISTINCT _batch), max(_batch), min(_synced) FROM device_status
