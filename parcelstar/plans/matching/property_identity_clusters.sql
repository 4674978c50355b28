WITH RECURSIVE keyed AS (
    SELECT
        record_no,
        CASE WHEN property_id NOT IN ('', ' ', 'Unknown', 'Not available') THEN property_id END AS id,
        [part FOR part IN [state, county, assessor_id] IF part NOT IN ('', ' ', 'Unknown', 'Not available')] AS parcel
    FROM property_records
),
to_first (a, b) AS (
    SELECT record_no, min(record_no) OVER (PARTITION BY id) FROM keyed WHERE id IS NOT NULL
    UNION
    SELECT record_no, min(record_no) OVER (PARTITION BY parcel) FROM keyed WHERE len(parcel) = 3
),
links (record_no, other) AS (SELECT a, b FROM to_first UNION SELECT b, a FROM to_first),
reached (record_no, origin) AS (
    SELECT record_no, record_no FROM keyed
    UNION
    SELECT other, origin FROM reached JOIN links USING (record_no) WHERE origin < other
)
SELECT
    record_no,
    cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_records,
    count(DISTINCT id) OVER (PARTITION BY cluster_id) AS cluster_property_ids
FROM keyed JOIN (SELECT record_no, min(origin) AS cluster_id FROM reached GROUP BY record_no) USING (record_no)
