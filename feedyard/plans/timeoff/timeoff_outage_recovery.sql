-- The requests that a window back to the first staged report takes from the raw report.
WITH reports AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(reports, 1)::INT AS entry_no, unnest(reports) AS entry FROM api_pages)
),
report_rows AS (
    SELECT page_id, entry_no AS report_no, generate_subscripts(content, 1)::INT AS row_no,
        unnest(content) AS cells, list_transform("columns", lambda c: c.label) AS labels
    FROM reports
),
named_rows AS (
    SELECT page_id, report_no, row_no, labels,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'GUID')] AS guid,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Date Submitted')] AS date_submitted,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Date Updated')] AS date_updated,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Leave Start')] AS leave_start
    FROM report_rows
),
requests AS (
    SELECT *,
        concat_ws(' | ', coalesce(guid, 'None'), coalesce(date_submitted, 'None'), coalesce(leave_start, 'None'))
            AS record_id
    FROM named_rows WHERE list_has_all(labels, ['GUID', 'Date Submitted', 'Date Updated', 'Leave Start'])
),
timed AS (
    SELECT *, try_strptime(upper(regexp_replace(date_updated, '\s+', ' ', 'g')), '%Y-%m-%d %I:%M %p') AS updated_at
    FROM requests
    WHERE regexp_full_match(date_updated, '\d{4}-\d\d?-\d\d?\s+(0?[1-9]|1[0-2]):\d\d?\s+[AaPp][Mm]')
        AND updated_at IS NOT NULL
),
first_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT min(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
widened AS (
    SELECT greatest(ceil(epoch(TIMESTAMP '2024-11-04' - max(_synced)) / 86400), 10)::INT AS recent_days
    FROM first_report
),
taken AS (
    SELECT * FROM timed, widened WHERE updated_at >= TIMESTAMP '2024-11-04' - to_days(recent_days)
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY page_id DESC, report_no DESC, row_no DESC) = 1
)
SELECT record_id, CASE WHEN first_report.feed IS NULL THEN 'insert' ELSE 'update' END AS action, taken.date_updated,
    first_report.date_updated AS stored_updated, updated_at < '2024-10-25' AS recovered, recent_days
FROM taken LEFT JOIN first_report USING (record_id)
