-- uses: keyed_records
SELECT legal_description, subdivision, legal_id, min(record_no) AS first_record_no, count(*) AS record_count
FROM keyed_records
GROUP BY ALL
