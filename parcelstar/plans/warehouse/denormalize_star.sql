-- uses: typed_fact_lines
WITH members AS (FROM staged_lines WHERE is_first)
SELECT
    fact_id, bedrooms, square_footage, last_sale_price,
    d.day AS last_sale_date,
    d.amounts['sale_year']::INT AS sale_year,
    d.amounts['sale_month']::INT AS sale_month,
    d.texts['month_name'] AS month_name,
    d.amounts['sale_quarter']::INT AS sale_quarter,
    o.texts['owner_name'] AS owner_name,
    o.amounts['owner_occupied'] AS owner_occupied,
    f.texts['features'] AS features,
    f.texts['property_type'] AS property_type,
    f.texts['zoning'] AS zoning,
    p.texts['county'] AS county,
    p.texts['zip_code'] AS zip_code,
    p.texts['formatted_address'] AS formatted_address,
    p.texts['state'] AS state,
    p.texts['city'] AS city,
    l.texts['legal_description'] AS legal_description,
    l.texts['subdivision'] AS subdivision,
    (5 - list_count([d.row_key, o.row_key, f.row_key, p.row_key, l.row_key]))::INT AS unresolved
FROM typed_fact_lines AS facts
SEMI JOIN (FROM members WHERE key_column = 'fact_id') USING (line_no)
LEFT JOIN members AS d ON d.key_column = 'date_id' AND d.row_key = date_id
LEFT JOIN members AS o ON o.key_column = 'owner_id' AND o.row_key = owner_id
LEFT JOIN members AS f ON f.key_column = 'features_id' AND f.row_key = features_id
LEFT JOIN members AS p ON p.key_column = 'location_id' AND p.row_key = location_id
LEFT JOIN members AS l ON l.key_column = 'legal_id' AND l.row_key = legal_id
