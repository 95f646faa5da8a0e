-- The first report with the newest recent batch merged in, flagged against the newest report.
WITH first_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT min(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
last_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT max(_batch) FROM timeoff_staging WHERE feed = 'full')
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
SELECT * EXCLUDE (feed),
    CASE WHEN date_submitted > '2024-01-01' THEN record_id NOT IN (SELECT record_id FROM last_report) END
        AS record_deleted
FROM merged
