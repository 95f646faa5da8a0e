-- The report rows with a valid update time.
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
        cells[len(labels) + 1 - list_position(list_reverse(labels), 'Date Updated')] AS date_updated
    FROM report_rows
),
timed AS (
    SELECT *, try_strptime(upper(regexp_replace(date_updated, '\s+', ' ', 'g')), '%Y-%m-%d %I:%M %p') AS updated_at
    FROM named_rows
    WHERE regexp_full_match(date_updated, '\d{4}-\d\d?-\d\d?\s+(0?[1-9]|1[0-2]):\d\d?\s+[AaPp][Mm]')
        AND updated_at IS NOT NULL
)
SELECT page_id, report_no, row_no, date_updated, updated_at, updated_at >= '2024-10-25' AS is_recent FROM timed
