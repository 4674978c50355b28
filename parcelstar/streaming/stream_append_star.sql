-- Records that arrive in order get the keys that a batch build would give them.
-- uses: keyed_records
SELECT
    record_no, location_id, owner_id, county, zip_code, formatted_address, state, city,
    owner_name, owner_occupied, last_sale_price
FROM keyed_records
