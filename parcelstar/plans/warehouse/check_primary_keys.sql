-- uses: staged_lines
SELECT
    table_name,
    row_key,
    count(*) AS line_count,
    min(line_no) AS first_line_no,
    max(line_no) AS last_line_no,
    count(DISTINCT content) AS variants
FROM staged_lines
GROUP BY table_name, row_key
HAVING count(*) > 1 OR row_key IS NULL
