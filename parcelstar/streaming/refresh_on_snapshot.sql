-- uses: daily_keyed_records
SELECT
    record_no, snapshot_date, date_id, owner_id, features_id, location_id, legal_id,
    sale_time, formatted_address, owner_name, last_sale_price
FROM daily_keyed_records
WHERE snapshot_date = (SELECT max(snapshot_date) FROM property_records)
