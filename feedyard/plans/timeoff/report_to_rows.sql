-- The complete time-off reports as named, keyed rows.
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
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Legal First Name')] AS legal_first_name,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Last Name')] AS last_name,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Job Title')] AS job_title,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Type')] AS leave_type,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Leave Start')] AS leave_start,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Leave End')] AS leave_end,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Days Off')] AS days_off,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Units')] AS units,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Approved')] AS approved,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Date Submitted')] AS date_submitted,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Date Updated')] AS date_updated,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Employee Notes')] AS employee_notes,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Manager Notes')] AS manager_notes
    FROM report_rows
),
requests AS (
    SELECT *,
        concat_ws(' | ', coalesce(guid, 'None'), coalesce(date_submitted, 'None'), coalesce(leave_start, 'None'))
            AS record_id
    FROM named_rows WHERE list_has_all(labels, ['GUID', 'Date Submitted', 'Date Updated', 'Leave Start'])
)
SELECT page_id, report_no, row_no, record_id, * EXCLUDE (page_id, report_no, row_no, record_id, labels)
FROM requests
