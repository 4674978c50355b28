-- uses: dated_records
SELECT DISTINCT property_id, sale_time, last_sale_price FROM dated_records WHERE property_id <> '' AND price > 0
