-- uses: keyed_records
SELECT
    record_no, record_no AS fact_id, date_id, owner_id, features_id, location_id, legal_id,
    bedrooms, square_footage, COLUMNS('_202\d$'), bathrooms, lot_size, last_sale_price, longitude, latitude
FROM keyed_records
