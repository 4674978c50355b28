-- The cleaned, dated records with the five keys of the full star.
-- uses: filled_records
SELECT
    *,
    dense_rank() OVER (ORDER BY first_of_date) AS date_id,
    dense_rank() OVER (ORDER BY first_of_owner) AS owner_id,
    dense_rank() OVER (ORDER BY first_of_features) AS features_id,
    dense_rank() OVER (ORDER BY first_of_location) AS location_id,
    dense_rank() OVER (ORDER BY first_of_legal) AS legal_id
FROM (
    SELECT
        *,
        min(record_no) OVER (PARTITION BY sale_time) AS first_of_date,
        min(record_no) OVER (PARTITION BY owner_name, owner_occupied) AS first_of_owner,
        min(record_no) OVER (PARTITION BY features, property_type, zoning) AS first_of_features,
        min(record_no) OVER (PARTITION BY county, zip_code, formatted_address, state, city) AS first_of_location,
        min(record_no) OVER (PARTITION BY legal_description, subdivision) AS first_of_legal
    FROM filled_records
    WHERE sale_time IS NOT NULL
)
