-- Each telematics user with its HR profile.
WITH users AS (
    SELECT * FROM fleet_registry WHERE entity = 'User'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1
),
profiles AS (
    SELECT * FROM (
        SELECT * FROM profile_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY _synced DESC, _index DESC) = 1
    ) WHERE id <> 'test-account' AND NOT _deleted
)
SELECT users.id AS driver_id, employee_no, is_driver, profiles.id AS profile_id, user_status,
    CASE
        WHEN coalesce(trim(employee_no, ' '), '') = '' THEN 'no_number' WHEN profiles.id IS NULL THEN 'no_profile'
        WHEN user_status IS DISTINCT FROM 'active' THEN 'not_active' ELSE 'ok'
    END AS finding
FROM users LEFT JOIN profiles
    ON nullif(translate(trim(employee_no, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
     = nullif(translate(trim(profiles.id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
QUALIFY row_number() OVER (PARTITION BY users.id ORDER BY profiles.id) = 1
