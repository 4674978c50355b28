-- The cleaned, dated records with five keys that are numbered within each snapshot.
-- uses: keyed_records
SELECT * REPLACE (
    dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_of_date) AS date_id,
    dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_of_owner) AS owner_id,
    dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_of_features) AS features_id,
    dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_of_location) AS location_id,
    dense_rank() OVER (PARTITION BY snapshot_date ORDER BY first_of_legal) AS legal_id
)
FROM (
    SELECT * REPLACE (
        min(record_no) OVER (PARTITION BY snapshot_date, date_id) AS first_of_date,
        min(record_no) OVER (PARTITION BY snapshot_date, owner_id) AS first_of_owner,
        min(record_no) OVER (PARTITION BY snapshot_date, features_id) AS first_of_features,
        min(record_no) OVER (PARTITION BY snapshot_date, location_id) AS first_of_location,
        min(record_no) OVER (PARTITION BY snapshot_date, legal_id) AS first_of_legal
    )
    FROM keyed_records
)
