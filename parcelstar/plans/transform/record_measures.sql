SELECT record_no, bedrooms, square_footage, bathrooms, lot_size, last_sale_price, longitude, latitude
FROM property_records
