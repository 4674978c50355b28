-- uses: keyed_records
SELECT record_no, owner_name, owner_occupied, owner_id FROM keyed_records
