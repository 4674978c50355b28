-- uses: filled_records
SELECT
    record_no,
    record_no AS fact_id,
    dense_rank() OVER (ORDER BY first_of_date) AS date_id,
    dense_rank() OVER (ORDER BY first_of_features) AS feature_id,
    dense_rank() OVER (ORDER BY first_of_location) AS location_id,
    bedrooms, square_footage, bathrooms, lot_size, last_sale_price, sale_time AS last_sale_date, longitude, latitude
FROM (
    SELECT
        *,
        min(record_no) OVER (PARTITION BY sale_time) AS first_of_date,
        min(record_no) OVER (PARTITION BY features, property_type, zoning) AS first_of_features,
        min(record_no) OVER (PARTITION BY county, zip_code, formatted_address, state, city) AS first_of_location
    FROM filled_records
)
