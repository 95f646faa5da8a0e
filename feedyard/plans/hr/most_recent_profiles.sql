-- The 400 most recently updated profile entries.
WITH profile_entries AS (
    SELECT page_id, entry_no, entry.*
    FROM (SELECT page_id, generate_subscripts(profiles, 1)::INT AS entry_no, unnest(profiles) AS entry FROM api_pages)
)
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, page_id, entry_no)::INT AS recency_rank,
    id, user_status, first_name, last_name, email, updated_at
FROM profile_entries
QUALIFY recency_rank <= 400
