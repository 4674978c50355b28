-- uses: current_records
SELECT
    property_id, record_no, state, county,
    row_number() OVER (stratum ORDER BY sha256(property_id))::INT AS draw_no,
    count(*) OVER stratum / least(count(*) OVER stratum, 20) AS weight
FROM (SELECT * REPLACE (coalesce(county, 'Not available') AS county) FROM current_records)
WINDOW stratum AS (PARTITION BY state, county)
QUALIFY draw_no <= 20
