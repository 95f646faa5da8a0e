-- The reports that lack a required label.
WITH reports AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(reports, 1)::INT AS entry_no, unnest(reports) AS entry FROM api_pages)
),
labelled AS (
    SELECT *, coalesce(list_transform("columns", lambda c: c.label), []) AS labels FROM reports
)
SELECT page_id, entry_no AS report_no,
    list_filter(['GUID', 'Date Submitted', 'Date Updated', 'Leave Start'], lambda l: NOT list_contains(labels, l))
        AS missing_labels,
    coalesce(len(content), 0)::INT AS row_count
FROM labelled
WHERE len(missing_labels) > 0
