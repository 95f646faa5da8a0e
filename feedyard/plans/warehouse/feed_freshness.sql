-- The newest sync time of each loaded table.
WITH newest AS (
    SELECT 'timeoff_staging' AS table_name, max(_synced) AS last_synced FROM timeoff_staging
    UNION ALL SELECT 'profile_log', max(_synced) FROM profile_log
    UNION ALL SELECT 'group_log', max(_synced) FROM group_log
    UNION ALL SELECT 'profile_groups', max(_synced) FROM profile_groups
    UNION ALL SELECT 'device_status', max(_synced) FROM device_status
    UNION ALL SELECT 'duty_logs', max(_synced) FROM duty_logs
    UNION ALL SELECT 'fleet_events', max(_synced) FROM fleet_events
)
SELECT *, (epoch_us(TIMESTAMP '2024-11-04') - epoch_us(last_synced)) // 1000000 AS age_seconds FROM newest
