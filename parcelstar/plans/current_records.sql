-- Each property's last fetched record.
-- uses: parsed_records
SELECT
    *,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0), false) AS located
FROM parsed_records
WHERE property_id <> ''
QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY property_id)
