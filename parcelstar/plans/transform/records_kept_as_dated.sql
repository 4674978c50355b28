-- uses: dated_records
SELECT record_no, property_id, sale_time FROM dated_records
