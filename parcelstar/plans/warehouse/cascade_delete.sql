-- uses: staged_foreign_keys, requested_members
WITH hit AS (SELECT line_no FROM staged_foreign_keys SEMI JOIN requested_members USING (key_column, row_key))
SELECT table_name, row_key, line_no
FROM staged_lines ANTI JOIN requested_members USING (key_column, row_key)
WHERE is_first AND NOT (table_name = 'staged_facts' AND line_no IN (FROM hit))
