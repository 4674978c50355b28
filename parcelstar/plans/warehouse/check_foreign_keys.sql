-- uses: staged_lines, staged_foreign_keys
SELECT line_no, fact_id, key_column, row_key AS missing_key
FROM staged_foreign_keys ANTI JOIN staged_lines USING (key_column, row_key)
