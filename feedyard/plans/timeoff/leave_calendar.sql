-- The active employees on approved leave per work location and day.
WITH requests AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT max(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
days AS (
    SELECT guid AS id, leave_start + unnest(generate_series(0, leave_end - leave_start))::INT AS leave_day
    FROM requests WHERE approved
),
placements AS (
    SELECT id, nullif(group_name, '') AS location,
        count(DISTINCT id) OVER (PARTITION BY nullif(group_name, '')) AS headcount
    FROM staff_rows WHERE active_employee
)
SELECT location, leave_day, count(DISTINCT id) AS away_count, headcount, count(DISTINCT id) / headcount AS away_share
FROM days JOIN placements USING (id) GROUP BY location, leave_day, headcount
