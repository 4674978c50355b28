-- uses: daily_keyed_records
SELECT record_no, snapshot_date, date_id, owner_id, features_id, location_id, legal_id, last_sale_price
FROM daily_keyed_records
