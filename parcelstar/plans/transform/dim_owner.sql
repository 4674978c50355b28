-- uses: keyed_records
SELECT owner_name, owner_occupied, owner_id, min(record_no) AS first_record_no, count(*) AS record_count
FROM keyed_records
GROUP BY ALL
