-- uses: parsed_records
WITH sightings AS (
    SELECT *, owner_name IS DISTINCT FROM lag(owner_name) OVER (PARTITION BY property_id ORDER BY fetch_no) AS starts
    FROM parsed_records
    WHERE property_id <> '' AND owner_name NOT IN ('', ' ', 'Unknown', 'Not available')
),
runs AS (
    SELECT property_id, version_no, owner_name, min(fetched_at) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY property_id ORDER BY fetch_no)::INT AS version_no
        FROM sightings
    )
    GROUP BY ALL
)
SELECT
    property_id, version_no, owner_name, valid_from,
    lead(valid_from) OVER (PARTITION BY property_id ORDER BY version_no) AS valid_to,
    valid_to IS NULL AS is_current,
    sightings
FROM runs
