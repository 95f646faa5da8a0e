-- Hauled loads against grading results.
WITH csv AS (
    SELECT file_path, line_no,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda t: nullif(CASE WHEN t LIKE '"%"' THEN replace(t[2:-2], '""', '"') ELSE t END, '')
        ) AS f
    FROM board_lines
),
checked AS (
    SELECT *,
        CASE
            WHEN len(f) <> 7 THEN 'field_count'
            WHEN f[1] IS NOT NULL AND TRY_CAST(f[1] AS DATE) IS NULL
                OR NOT regexp_full_match(f[1], '\d{4}-\d\d-\d\d')
                OR NOT regexp_full_match(f[5], '\d{1,9}')
                OR NOT regexp_full_match(f[6], '\d{1,9}')
                OR NOT regexp_full_match(f[7], '\d+(\.\d+)?') THEN 'bad_value'
        END AS reject_reason
    FROM csv WHERE file_path LIKE 'grading/%' AND line_no > 1
),
grading AS (
    SELECT file_path, line_no, TRY_CAST(f[1] AS DATE) AS kill_date, f[2] AS farm_name, f[3] AS load_no,
        f[4] AS actual_tractor, TRY_CAST(f[5] AS INT) AS bird_count, TRY_CAST(f[6] AS INT) AS transit_minutes,
        TRY_CAST(f[7] AS DOUBLE) AS grade_a_percent
    FROM checked WHERE reject_reason IS NULL
),
headed AS (
    SELECT split_part(file_path, '/', 1) AS folder, line.f, header.f AS names
    FROM csv AS line JOIN csv AS header USING (file_path)
    WHERE header.line_no = 1 AND line.line_no <> 1 AND regexp_full_match(file_path, '(load|driver)/[^/]*\.csv')
),
loads AS (
    SELECT f[list_position(names, 'load_no')] AS load_no, f[list_position(names, 'bird_count')] AS birds
    FROM headed WHERE folder = 'load'
),
hauled AS (
    SELECT load_no, count(*) AS lines,
        max(CASE WHEN regexp_full_match(birds, '\d{1,9}') THEN birds::INT END) AS loaded_birds
    FROM loads GROUP BY ALL
),
graded AS (
    SELECT load_no, count(*) AS lines, max(bird_count) AS graded_birds FROM grading GROUP BY ALL
)
SELECT load_no, coalesce(hauled.lines, 0) AS load_count, coalesce(graded.lines, 0) AS grading_count,
    loaded_birds, graded_birds,
    CASE
        WHEN grading_count = 0 THEN 'ungraded' WHEN load_count = 0 THEN 'no_load'
        WHEN load_count > 1 OR grading_count > 1 THEN 'repeated'
        WHEN loaded_birds <> graded_birds THEN 'birds_differ' ELSE 'ok'
    END AS finding
FROM hauled FULL JOIN graded USING (load_no)
WHERE load_no IS NOT NULL
