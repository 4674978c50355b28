-- Every staged line with its primary key, and whether it is the first line of that key.
-- uses: staged_cells
SELECT *, row_key IS NOT NULL AND line_no = min(line_no) OVER (PARTITION BY table_name, row_key) AS is_first
FROM (
    SELECT
        table_name,
        key_column,
        line_no,
        max(key_value) FILTER (column_name = key_column) AS row_key,
        count(problem) > 0 AS has_bad_cell,
        list(cell ORDER BY column_name) AS content,
        map_from_entries(list((column_name, filled))) AS texts,
        map_from_entries(list((column_name, amount))) AS amounts,
        max(day) AS day
    FROM staged_cells
    GROUP BY table_name, key_column, line_no
)
