-- Every staged cell as text, with its load type, its typed value, and the problem if it doesn't fit.
WITH cells AS (
    SELECT 'staged_facts' AS table_name, 'fact_id' AS key_column, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_facts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'staged_dates', 'date_id', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_dates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'staged_owners', 'owner_id', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_owners)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'staged_features', 'features_id', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_features)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'staged_locations', 'location_id', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_locations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'staged_legal', 'legal_id', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM staged_legal)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
),
kinds AS (
    SELECT
        * REPLACE (line_no::BIGINT AS line_no),
        CASE WHEN cell NOT IN ('', ' ', 'Not available') THEN cell END AS filled,
        CASE WHEN suffix(column_name, '_id') THEN 'key'
             WHEN table_name = 'staged_facts' OR column_name = 'owner_occupied' THEN 'number'
             WHEN column_name IN ('sale_year', 'sale_month', 'sale_quarter') THEN 'whole'
             WHEN column_name = 'last_sale_date' THEN 'date'
             ELSE 'text' END AS kind
    FROM cells
),
typed AS (
    SELECT
        *,
        CASE WHEN kind = 'key' THEN filled::BIGINT END AS key_value,
        CASE WHEN kind = 'number' AND regexp_full_match(filled, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(filled AS DOUBLE)) THEN try_cast(filled AS DOUBLE)
             WHEN kind = 'whole' AND regexp_full_match(filled, ' *[+-]?\d+ *') THEN try_cast(filled AS INT)
        END AS amount,
        CASE WHEN kind = 'date' AND regexp_matches(filled, '^\d{4}-\d\d-\d\d( |$)')
             THEN try_cast(left(filled, 10) AS DATE) END AS day
    FROM kinds
)
SELECT
    *,
    CASE WHEN filled IS NULL THEN NULL
         WHEN kind IN ('number', 'whole', 'date') AND amount IS NULL AND day IS NULL THEN 'not_' || kind
         WHEN length(filled) > MAP {'county': 300, 'state': 200, 'city': 200}[column_name] THEN 'too_long'
    END AS problem
FROM typed
