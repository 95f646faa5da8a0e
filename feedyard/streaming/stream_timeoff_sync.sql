-- Every recent batch merged, flagged against the newest report.
WITH last_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT max(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
merged AS (
    SELECT * FROM timeoff_staging WHERE feed = 'recent' AND _batch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _batch DESC, _index DESC) = 1
)
SELECT * EXCLUDE (feed),
    CASE WHEN date_submitted > '2024-01-01' THEN record_id NOT IN (SELECT record_id FROM last_report) END
        AS record_deleted
FROM merged
