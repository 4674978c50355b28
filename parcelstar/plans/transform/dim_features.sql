-- uses: keyed_records
SELECT features, property_type, zoning, features_id, min(record_no) AS first_record_no, count(*) AS record_count
FROM keyed_records
GROUP BY ALL
