-- uses: parsed_records
SELECT
    snapshot_date,
    count(*) AS record_count,
    count(*) FILTER (sale_time IS NULL) AS undated,
    count(*) FILTER (coalesce(property_id, '') = '') AS no_id,
    count(*) FILTER (property_id <> '' AND sighting_no > 1) AS repeats,
    count(*) FILTER (coalesce(last_sale_price, 0) <= 0) AS unpriced,
    count(*) FILTER ((abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)) IS NOT TRUE)
        AS unlocated,
    count(*) FILTER (NOT regexp_full_match(coalesce(zip_code, ''), '[0-9]{5}')) AS bad_zip,
    count(*) FILTER (coalesce(owner_name, '') IN ('', ' ', 'Unknown', 'Not available')) AS no_owner,
    count(*) FILTER (newest_so_far > snapshot_date) AS late
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY snapshot_date, property_id ORDER BY record_no) AS sighting_no,
        max(snapshot_date) OVER (ORDER BY record_no) AS newest_so_far
    FROM parsed_records
)
GROUP BY snapshot_date
