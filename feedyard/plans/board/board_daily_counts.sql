-- Load and driver records per processing date.
WITH csv AS (
    SELECT file_path, line_no,
        list_transform(
            regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda t: nullif(CASE WHEN t LIKE '"%"' THEN replace(t[2:-2], '""', '"') ELSE t END, '')
        ) AS f
    FROM board_lines
),
headed AS (
    SELECT split_part(file_path, '/', 1) AS folder, line.f, header.f AS names
    FROM csv AS line JOIN csv AS header USING (file_path)
    WHERE header.line_no = 1 AND line.line_no <> 1 AND regexp_full_match(file_path, '(load|driver)/[^/]*\.csv')
),
dated AS (
    SELECT folder, f[list_position(names, 'processing_date')] AS day FROM headed
)
SELECT folder AS source_table,
    CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END AS processing_date,
    count(CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN TRY_CAST(day AS DATE) END) AS record_count
FROM dated
GROUP BY ALL
ORDER BY source_table, processing_date DESC NULLS LAST
