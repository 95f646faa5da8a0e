-- Rows per staged batch beside those of the batch before.
WITH staged AS (
    SELECT 'timeoff_' || feed AS staging_name, _batch FROM timeoff_staging WHERE feed IN ('recent', 'full')
    UNION ALL SELECT 'group_log', _batch FROM group_log
    UNION ALL SELECT 'device_status', _batch FROM device_status
),
counts AS (
    SELECT staging_name, _batch, count(*) AS row_count,
        lag(count(*)) OVER (PARTITION BY staging_name ORDER BY _batch) AS previous_count
    FROM staged WHERE _batch IS NOT NULL GROUP BY staging_name, _batch
)
SELECT *, coalesce(row_count < 0.8::DOUBLE * previous_count, false) AS shrunk FROM counts
