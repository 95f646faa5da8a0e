-- The differences between successive full reports.
WITH requests AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full' AND _batch IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _batch, record_id ORDER BY _index DESC) = 1
),
steps AS (
    SELECT _batch AS step, lag(_batch) OVER (ORDER BY _batch) AS step_before
    FROM (SELECT DISTINCT _batch FROM requests)
    QUALIFY step_before IS NOT NULL
),
newer AS (
    SELECT * FROM requests JOIN steps ON _batch = step
),
older AS (
    SELECT * FROM requests JOIN steps ON _batch = step_before
),
compared AS (
    SELECT step, record_id,
        CASE WHEN o._batch IS NULL THEN 'added' WHEN n._batch IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
        list_filter([
            CASE WHEN n.approved IS DISTINCT FROM o.approved THEN 'approved' END,
            CASE WHEN n.date_updated IS DISTINCT FROM o.date_updated THEN 'date_updated' END,
            CASE WHEN n.days_off IS DISTINCT FROM o.days_off THEN 'days_off' END,
            CASE WHEN n.employee_notes IS DISTINCT FROM o.employee_notes THEN 'employee_notes' END,
            CASE WHEN n.leave_end IS DISTINCT FROM o.leave_end THEN 'leave_end' END,
            CASE WHEN n.leave_type IS DISTINCT FROM o.leave_type THEN 'leave_type' END,
            CASE WHEN n.manager_notes IS DISTINCT FROM o.manager_notes THEN 'manager_notes' END
        ], lambda name: name IS NOT NULL) AS differing
    FROM newer AS n FULL JOIN older AS o USING (step, record_id)
)
SELECT step AS _batch, record_id, change_type,
    CASE WHEN change_type = 'changed' THEN differing ELSE [] END AS changed_columns
FROM compared
WHERE change_type <> 'changed' OR len(differing) > 0
