-- The rows of the compact export whose cells fit, one for each primary key.
-- uses: compact_csv_rows
WITH layouts (target_table, key_at, kinds) AS (
    VALUES
        ('features_dim', 4, ['text', 'text', 'text', 'key']),
        ('location_dim', 6, ['300', 'text', '300', '200', '200', 'key']),
        ('date_dim', 6, ['date', 'whole', 'whole', 'text', 'whole', 'key']),
        ('fact_table', 1, ['key', 'key', 'key', 'key', 'number', 'number', 'number', 'number', 'number', 'date',
                           'number', 'number'])
)
SELECT *, try_cast(cells[key_at] AS BIGINT) AS row_key
FROM compact_csv_rows JOIN layouts USING (target_table)
WHERE line_no > 0 AND len(cells) = len(kinds) AND cells[key_at] <> '' AND list_bool_and([
    CASE kinds[place]
        WHEN 'text' THEN true
        WHEN 'key' THEN cell = '' OR cell SIMILAR TO ' *[+-]?\d+ *' AND try_cast(cell AS BIGINT) IS NOT NULL
        WHEN 'whole' THEN cell = '' OR cell SIMILAR TO ' *[+-]?\d+ *' AND try_cast(cell AS INT) IS NOT NULL
        WHEN 'number' THEN cell = '' OR cell SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'
        WHEN 'date' THEN cell IN ('', ' ', 'Not available')
            OR regexp_matches(cell, '^\d{4}-\d\d-\d\d( |$)') AND try_cast(left(cell, 10) AS DATE) IS NOT NULL
        ELSE length(cell) <= try_cast(kinds[place] AS INT)
    END
    FOR cell, place IN cells
])
QUALIFY row_number() OVER (PARTITION BY target_table, row_key ORDER BY file_id, line_no) = 1
