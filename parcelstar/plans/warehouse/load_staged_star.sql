-- uses: staged_lines, staged_foreign_keys
WITH orphans AS (
    SELECT line_no
    FROM staged_foreign_keys
    ANTI JOIN (FROM staged_lines WHERE is_first AND NOT has_bad_cell) USING (key_column, row_key)
)
SELECT
    table_name,
    line_no,
    row_key,
    outcome,
    CASE WHEN outcome = 'loaded' THEN amounts['last_sale_price'] END AS loaded_price
FROM (
    SELECT
        *,
        CASE WHEN row_key IS NULL THEN 'null_key'
             WHEN NOT is_first THEN 'duplicate_key'
             WHEN has_bad_cell THEN 'bad_cell'
             WHEN table_name = 'staged_facts' AND line_no IN (FROM orphans) THEN 'orphan'
             ELSE 'loaded' END AS outcome
    FROM staged_lines
)
