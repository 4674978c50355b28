-- uses: staged_lines, staged_foreign_keys
WITH looks AS (
    SELECT table_name, line_no, list(if(kind = 'date', left(filled, 10), filled) ORDER BY column_name) AS look
    FROM staged_cells
    WHERE kind <> 'key' AND table_name <> 'staged_facts'
    GROUP BY ALL
),
members AS (
    SELECT table_name, key_column, row_key, min(row_key) OVER (PARTITION BY table_name, look) AS kept_id
    FROM looks JOIN staged_lines USING (table_name, line_no)
    WHERE is_first
)
SELECT table_name, row_key AS member_id, kept_id, count(line_no) AS facts_moved
FROM members LEFT JOIN staged_foreign_keys USING (key_column, row_key)
WHERE row_key <> kept_id
GROUP BY ALL
