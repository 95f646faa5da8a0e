-- The periods in which a profile's status, job and pay held.
WITH versions AS (
    SELECT * FROM profile_log WHERE id <> 'test-account'
    QUALIFY row_number() OVER (PARTITION BY id, _synced ORDER BY _index DESC) = 1
),
starts AS (
    SELECT * FROM versions
    WINDOW w AS (PARTITION BY id ORDER BY _synced)
    QUALIFY row_number() OVER w = 1
        OR _deleted IS DISTINCT FROM lag(_deleted) OVER w
        OR user_status IS DISTINCT FROM lag(user_status) OVER w
        OR job_id IS DISTINCT FROM lag(job_id) OVER w
        OR salary_yearly_amount IS DISTINCT FROM lag(salary_yearly_amount) OVER w
)
SELECT id, _synced AS valid_from, lead(_synced) OVER (PARTITION BY id ORDER BY _synced) AS valid_to,
    _deleted, user_status, job_id, salary_yearly_amount
FROM starts
