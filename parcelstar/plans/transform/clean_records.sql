-- uses: filled_records
SELECT
    record_no, property_id, formatted_address, address_line2, city, state, zip_code, county, latitude, longitude,
    bedrooms, bathrooms, square_footage, lot_size, year_built, property_type, zoning, assessor_id, legal_description,
    subdivision, last_sale_price, sale_time, owner_occupied, features, owner_name
FROM filled_records
WHERE sale_time IS NOT NULL
