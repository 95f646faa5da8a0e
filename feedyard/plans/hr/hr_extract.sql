-- The records that one HR batch lands.
WITH profile_entries AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(profiles, 1)::INT AS entry_no, unnest(profiles) AS entry FROM api_pages)
),
group_entries AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(hr_groups, 1)::INT AS entry_no, unnest(hr_groups) AS entry FROM api_pages)
),
reports AS (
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
landed AS (
    (SELECT 'profiles' AS feed, id AS record_id, NULL::VARCHAR AS date_updated FROM profile_entries
     ORDER BY updated_at DESC NULLS LAST, page_id, entry_no LIMIT 400)
    UNION ALL SELECT 'groups', id, NULL FROM group_entries
    UNION ALL SELECT 'timeoff_full', record_id, date_updated FROM timed
    UNION ALL SELECT 'timeoff_recent', record_id, date_updated FROM timed WHERE updated_at >= '2024-10-25'
)
SELECT *, 3744::BIGINT AS _batch, TIMESTAMP '2024-11-04' AS _synced FROM landed
