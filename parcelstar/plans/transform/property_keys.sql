SELECT
    property_id,
    min(record_no) AS first_record_no,
    count(*) AS record_count,
    row_number() OVER (ORDER BY min(record_no)) AS property_key
FROM property_records
WHERE property_id <> ''
GROUP BY property_id
