-- The report values that do not fit their staging column.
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
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Date Updated')] AS date_updated,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Leave Start')] AS leave_start,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Leave End')] AS leave_end,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Days Off')] AS days_off,
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Approved')] AS approved
    FROM report_rows
),
requests AS (
    SELECT * FROM named_rows
    WHERE list_has_all(labels, ['GUID', 'Date Submitted', 'Date Updated', 'Leave Start'])
        AND regexp_full_match(date_updated, '\d{4}-\d\d?-\d\d?\s+(0?[1-9]|1[0-2]):\d\d?\s+[AaPp][Mm]')
        AND try_strptime(upper(regexp_replace(date_updated, '\s+', ' ', 'g')), '%Y-%m-%d %I:%M %p') IS NOT NULL
),
checked AS (
    SELECT 'leave_start' AS column_name, leave_start AS value,
        CASE WHEN regexp_full_match(leave_start, '\d{4}-\d\d-\d\d') THEN TRY_CAST(leave_start AS DATE) END IS NULL AS is_lost
    FROM requests
    UNION ALL
    SELECT 'leave_end', leave_end,
        CASE WHEN regexp_full_match(leave_end, '\d{4}-\d\d-\d\d') THEN TRY_CAST(leave_end AS DATE) END IS NULL
    FROM requests
    UNION ALL SELECT 'days_off', days_off, TRY_CAST(days_off AS DOUBLE) IS NULL FROM requests
    UNION ALL SELECT 'approved', approved, TRY_CAST(approved AS BOOLEAN) IS NULL FROM requests
)
SELECT column_name, value, count(*) AS row_count FROM checked WHERE is_lost AND value IS NOT NULL GROUP BY ALL
