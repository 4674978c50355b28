-- uses: clean_records
WITH cells AS (
    SELECT 'raw' AS stage, *
    FROM (SELECT COLUMNS(* EXCLUDE (record_no, snapshot_date, fetched_at)) IS NOT NULL FROM property_records)
    UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'clean', *
    FROM (SELECT COLUMNS(* EXCLUDE (record_no)) IS NOT NULL FROM clean_records)
    UNPIVOT (filled FOR column_name IN (COLUMNS(*)))
)
SELECT
    stage,
    column_name,
    CASE WHEN column_name SIMILAR TO '.*itude|.*rooms|square_footage|lot_size|last_sale_price' THEN 'double'
         WHEN column_name = 'year_built' THEN 'int'
         WHEN column_name = 'sale_time' THEN 'timestamp'
         WHEN column_name = 'owner_occupied' THEN if(stage = 'raw', 'boolean', 'double')
         WHEN column_name = 'tax_assessment' THEN 'map<string,struct<value:double>>'
         WHEN column_name = 'property_taxes' THEN 'map<string,struct<total:double>>'
         WHEN column_name = 'owner' THEN 'struct<names:array<string>>'
         ELSE 'string' END AS data_type,
    count(*) AS row_count,
    count(*) FILTER (filled) AS non_null
FROM cells
GROUP BY stage, column_name
