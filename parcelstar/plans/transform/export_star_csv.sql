-- uses: keyed_records
WITH members (dimension, member_id, cells) AS (
    SELECT 'owner', owner_id, [owner_name, owner_occupied::VARCHAR] FROM keyed_records
    UNION SELECT 'legal', legal_id, [legal_description, subdivision] FROM keyed_records
    UNION SELECT 'features', features_id, [features, property_type, zoning] FROM keyed_records
    UNION SELECT 'location', location_id, [county, zip_code, formatted_address, state, city] FROM keyed_records
    UNION
    SELECT
        'date',
        date_id,
        [
            strftime(sale_time, '%Y-%m-%d %H:%M:%S+00:00'), sale_year::VARCHAR, month(sale_time)::VARCHAR,
            monthname(sale_time), quarter(sale_time)::VARCHAR
        ]
    FROM keyed_records
)
SELECT dimension, member_id, c[1] AS cell_1, c[2] AS cell_2, c[3] AS cell_3, c[4] AS cell_4, c[5] AS cell_5
FROM (SELECT *, [coalesce(cell, '') FOR cell IN cells] AS c FROM members)
