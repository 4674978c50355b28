-- uses: keyed_records
SELECT
    county, zip_code, formatted_address, state, city, location_id,
    min(record_no) AS first_record_no, count(*) AS record_count
FROM keyed_records
GROUP BY ALL
