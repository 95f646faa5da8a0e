-- The requests of the newest report that the synced table lacks or holds in an older state.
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
SELECT record_id,
    CASE
        WHEN m._batch IS NULL THEN 'missing'
        WHEN m._batch < r._batch AND m.date_updated IS DISTINCT FROM r.date_updated THEN 'stale'
    END AS finding,
    m._batch AS stored_batch, m.date_updated AS stored_updated, r.date_updated AS report_updated
FROM last_report AS r LEFT JOIN merged AS m USING (record_id)
WHERE finding IS NOT NULL
