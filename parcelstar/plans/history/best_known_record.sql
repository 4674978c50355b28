-- uses: parsed_records
WITH known AS (
    SELECT
        property_id,
        fetch_no,
        nullif(greatest(COLUMNS(['bedrooms', 'bathrooms', 'square_footage', 'lot_size', 'year_built']), 0), 0),
        nullif(nullif(nullif(nullif(
            COLUMNS(['property_type', 'zoning', 'county', 'assessor_id', 'legal_description']), ''), ' '), 'Unknown'),
            'Not available'
        )
    FROM parsed_records
    WHERE property_id <> ''
),
gaps AS (
    SELECT property_id, bool_or(is_known) AND NOT arg_max(is_known, fetch_no) AS is_recovered
    FROM (SELECT property_id, fetch_no, COLUMNS(* EXCLUDE (property_id, fetch_no)) IS NOT NULL FROM known)
    UNPIVOT (is_known FOR field IN (COLUMNS(* EXCLUDE (property_id, fetch_no))))
    GROUP BY property_id, field
)
SELECT
    property_id, bedrooms, bathrooms, square_footage, lot_size, year_built,
    property_type, zoning, county, assessor_id, legal_description, recovered
FROM (SELECT property_id, arg_max(COLUMNS(* EXCLUDE (property_id, fetch_no)), fetch_no) FROM known GROUP BY property_id)
JOIN (SELECT property_id, count(*) FILTER (is_recovered)::INT AS recovered FROM gaps GROUP BY ALL) USING (property_id)
