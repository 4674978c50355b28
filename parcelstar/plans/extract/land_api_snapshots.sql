-- uses: response_elements
SELECT
    response_id,
    array_index,
    snapshot_date,
    CASE WHEN json_type(element, '$.id') = 'VARCHAR' THEN element ->> '$.id' END AS property_id,
    len(json_keys(element))::INT AS field_count,
    regexp_replace(json_normalize(element), '(\d)\.0([,}\]])', '\1\2', 'g') AS record_json
FROM response_elements
WHERE is_record
