-- uses: flat_records
SELECT record_no, features FROM flat_records
