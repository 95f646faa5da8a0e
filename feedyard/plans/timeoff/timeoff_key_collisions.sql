-- The record keys that a batch holds more than once.
SELECT feed, _batch, record_id, count(*) AS row_count, count(DISTINCT _index) AS request_count,
    max(_index) AS winning_index, list_sort(list_distinct(list(leave_type))) AS leave_types,
    CASE WHEN request_count = 1 THEN 'replayed' ELSE 'collision' END AS finding
FROM timeoff_staging
WHERE _batch IS NOT NULL
GROUP BY feed, _batch, record_id
HAVING count(*) > 1
