-- uses: staged_foreign_keys, requested_members
SELECT fact_id, request_id, requested_at AT TIME ZONE 'UTC' AS deleted_at
FROM staged_foreign_keys
JOIN requested_members USING (key_column, row_key)
SEMI JOIN (FROM staged_lines WHERE table_name = 'staged_facts' AND is_first) USING (line_no)
QUALIFY row_number() OVER (PARTITION BY fact_id ORDER BY requested_at, request_id) = 1
