-- uses: flat_records
SELECT record_no, COLUMNS('_202\d$'), owner_name, features FROM flat_records
