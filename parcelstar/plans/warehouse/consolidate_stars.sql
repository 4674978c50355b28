-- uses: loaded_cells, loaded_staged_facts, sound_compact_rows, load_compact_csv
WITH full_lines AS (
    SELECT
        table_name,
        max(key_value) AS member_key,
        map(list(column_name), list(coalesce(day::VARCHAR, amount::INT::VARCHAR, filled))) AS cell
    FROM loaded_cells
    WHERE table_name IN ('staged_dates', 'staged_features', 'staged_locations')
    GROUP BY table_name, line_no
),
full_members AS (
    SELECT dimension, member_key, [cell[name] FOR name IN names] AS attributes
    FROM full_lines JOIN (
        VALUES
            ('staged_dates', 'date_dim', ['last_sale_date', 'sale_year', 'sale_month', 'month_name', 'sale_quarter']),
            ('staged_features', 'features_dim', ['features', 'property_type', 'zoning']),
            ('staged_locations', 'location_dim', ['county', 'zip_code', 'formatted_address', 'state', 'city'])
    ) AS layouts (table_name, dimension, names) USING (table_name)
),
compact_members AS (
    SELECT target_table AS dimension, row_key AS old_key, [
        CASE WHEN cell IN ('', ' ', 'Not available') THEN NULL
             WHEN kinds[place] = 'date' THEN left(cell, 10)
             WHEN kinds[place] = 'whole' THEN try_cast(cell AS INT)::VARCHAR
             ELSE cell END
        FOR cell, place IN cells[:-2]
    ] AS attributes
    FROM sound_compact_rows
    WHERE target_table <> 'fact_table'
),
members AS (
    FROM full_members
    UNION ALL
    SELECT
        dimension,
        row_number() OVER (PARTITION BY dimension ORDER BY min(old_key))
            + (SELECT coalesce(max(member_key), 0) FROM full_members AS known WHERE known.dimension = added.dimension),
        attributes
    FROM (FROM compact_members ANTI JOIN full_members USING (dimension, attributes)) AS added
    GROUP BY dimension, attributes
),
moves AS (
    SELECT dimension, old_key, min(member_key) AS member_key
    FROM compact_members JOIN members USING (dimension, attributes)
    GROUP BY ALL
),
facts AS (
    SELECT 'full' AS source, fact_id, date_id, owner_id, features_id, location_id, legal_id, last_sale_price
    FROM loaded_staged_facts
    UNION ALL
    SELECT
        'compact',
        fact_id,
        (SELECT member_key FROM moves WHERE dimension = 'date_dim' AND old_key = date_id),
        NULL,
        (SELECT member_key FROM moves WHERE dimension = 'features_dim' AND old_key = feature_id),
        (SELECT member_key FROM moves WHERE dimension = 'location_dim' AND old_key = location_id),
        NULL,
        last_sale_price
    FROM load_compact_csv
)
SELECT
    source,
    facts.fact_id AS source_fact_id,
    row_number() OVER (ORDER BY source, facts.fact_id) AS fact_id,
    facts.* EXCLUDE (source, fact_id),
    d.attributes[1]::DATE AS last_sale_date,
    p.attributes[3] AS formatted_address,
    f.attributes[1] AS features
FROM facts
LEFT JOIN members AS d ON d.dimension = 'date_dim' AND d.member_key = date_id
LEFT JOIN members AS p ON p.dimension = 'location_dim' AND p.member_key = location_id
LEFT JOIN members AS f ON f.dimension = 'features_dim' AND f.member_key = features_id
