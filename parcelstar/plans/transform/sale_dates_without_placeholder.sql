SELECT record_no, nullif(last_sale_date, 'Not available') AS last_sale_date FROM property_records
