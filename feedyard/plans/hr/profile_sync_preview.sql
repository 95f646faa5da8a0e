-- The differences between the current profiles before 28 October 2024 and now.
WITH profiles AS (
    SELECT * FROM (
        SELECT * FROM profile_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE id <> 'test-account' AND NOT _deleted
),
stored AS (
    SELECT * FROM (
        SELECT * FROM profile_log WHERE _synced < '2024-10-28'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE id <> 'test-account' AND NOT _deleted
),
compared AS (
    SELECT id,
        CASE WHEN o.id IS NULL THEN 'insert' WHEN n.id IS NULL THEN 'delete' ELSE 'update' END AS action,
        list_filter([
            CASE WHEN n.first_name IS DISTINCT FROM o.first_name THEN 'first_name' END,
            CASE WHEN n.last_name IS DISTINCT FROM o.last_name THEN 'last_name' END,
            CASE WHEN n.full_name IS DISTINCT FROM o.full_name THEN 'full_name' END,
            CASE WHEN n.email IS DISTINCT FROM o.email THEN 'email' END,
            CASE WHEN n.user_status IS DISTINCT FROM o.user_status THEN 'user_status' END,
            CASE WHEN n.job_id IS DISTINCT FROM o.job_id THEN 'job_id' END,
            CASE WHEN n.start_date IS DISTINCT FROM o.start_date THEN 'start_date' END,
            CASE WHEN n.departure_date IS DISTINCT FROM o.departure_date THEN 'departure_date' END,
            CASE WHEN n.salary_is_hourly IS DISTINCT FROM o.salary_is_hourly THEN 'salary_is_hourly' END,
            CASE WHEN n.salary_yearly_amount IS DISTINCT FROM o.salary_yearly_amount THEN 'salary_yearly_amount' END,
            CASE WHEN n.bio IS DISTINCT FROM o.bio THEN 'bio' END
        ], lambda name: name IS NOT NULL) AS differing
    FROM profiles AS n FULL JOIN stored AS o USING (id)
)
SELECT id, action, CASE WHEN action = 'update' THEN differing ELSE [] END AS changed_columns
FROM compared
WHERE action <> 'update' OR len(differing) > 0
