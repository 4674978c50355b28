-- uses: current_records
SELECT
    property_id, record_no, fetched_at, formatted_address, last_sale_price, last_sale_date, owner_name,
    first_snapshot, sightings
FROM current_records
JOIN (
    SELECT property_id, min(snapshot_date) AS first_snapshot, count(*) AS sightings
    FROM property_records
    GROUP BY property_id
) USING (property_id)
