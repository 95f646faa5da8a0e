-- The last staged report with the raw report merged in, flagged against the raw report.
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
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Leave Start')] AS leave_start,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Type')] AS leave_type,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Manager Notes')] AS manager_notes,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Leave End')] AS leave_end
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
last_report AS (
    SELECT * FROM timeoff_staging WHERE feed = 'full'
        AND _batch = (SELECT max(_batch) FROM timeoff_staging WHERE feed = 'full')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY _index DESC) = 1
),
updated AS (
    SELECT * FROM timed WHERE updated_at >= '2024-10-25'
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY page_id DESC, report_no DESC, row_no DESC) = 1
),
merged AS (
    SELECT record_id, guid, leave_type, date_submitted, date_updated, manager_notes,
        CASE WHEN regexp_full_match(leave_end, '\d{4}-\d\d-\d\d') THEN TRY_CAST(leave_end AS DATE) END AS leave_end
    FROM updated
    UNION ALL
    SELECT record_id, guid, leave_type, date_submitted, date_updated, manager_notes, leave_end
    FROM last_report ANTI JOIN updated USING (record_id)
)
SELECT *,
    CASE WHEN date_submitted > '2024-01-01' THEN record_id NOT IN (SELECT record_id FROM timed) END AS record_deleted
FROM merged
