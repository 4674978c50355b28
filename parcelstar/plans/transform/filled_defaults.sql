-- uses: filled_records
SELECT
    record_no, bedrooms, bathrooms, square_footage, lot_size, year_built, last_sale_price, owner_occupied,
    address_line2, assessor_id, property_type, zoning, county, legal_description, subdivision, features
FROM filled_records
