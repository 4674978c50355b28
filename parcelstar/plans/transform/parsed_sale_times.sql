-- uses: parsed_records
SELECT record_no, last_sale_date, sale_time FROM parsed_records
