SELECT record_no, property_id, ('0x' || left(sha256(source_id || '#' || occurrence), 15))::BIGINT AS record_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY record_no) AS occurrence
    FROM (SELECT record_no, property_id, coalesce(property_id, '') AS source_id FROM property_records)
)
