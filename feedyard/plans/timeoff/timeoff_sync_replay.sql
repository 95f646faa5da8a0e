-- The audit of one sync per staged batch.
WITH first_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT min(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
runs AS (
    SELECT _batch AS run, max(max(_batch) FILTER (feed = 'full')) OVER (ORDER BY _batch) AS report
    FROM timeoff_staging WHERE _batch IS NOT NULL GROUP BY _batch
),
versions AS (
    SELECT record_id, date_submitted, _batch, _index, true AS seeded FROM first_report
    UNION ALL
    SELECT record_id, date_submitted, _batch, _index, false FROM timeoff_staging WHERE feed = 'recent'
),
stored AS (
    SELECT run, report, record_id, date_submitted, bool_or(seeded) OVER (PARTITION BY record_id) AS was_seeded
    FROM runs JOIN versions ON seeded OR _batch <= run
    QUALIFY row_number() OVER (PARTITION BY run, record_id ORDER BY seeded, _batch DESC, _index DESC) = 1
),
listed AS (
    SELECT DISTINCT _batch AS report, record_id, true AS is_listed FROM timeoff_staging WHERE feed = 'full'
),
flagged AS (
    SELECT *,
        last_value(CASE WHEN date_submitted > '2024-01-01' THEN is_listed IS NULL END IGNORE NULLS)
            OVER (PARTITION BY record_id ORDER BY run) AS flag
    FROM stored LEFT JOIN listed USING (report, record_id)
),
compared AS (
    SELECT *, lag(flag) OVER w AS flag_before, row_number() OVER w = 1 AND NOT was_seeded AS is_new
    FROM flagged
    WINDOW w AS (PARTITION BY record_id ORDER BY run)
)
SELECT run AS _batch, count(record_id) AS table_rows, count(*) FILTER (flag) AS flagged_rows,
    count(*) FILTER (is_new) AS inserted,
    count(*) FILTER (flag AND flag_before IS NOT TRUE) AS newly_flagged,
    count(*) FILTER (flag_before AND NOT flag) AS restored
FROM runs LEFT JOIN compared USING (run)
GROUP BY run
