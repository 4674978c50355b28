-- The non-NULL foreign keys of every staged fact line.
SELECT line_no, fact_id, key_column, row_key
FROM staged_facts UNPIVOT (row_key FOR key_column IN (date_id, owner_id, features_id, location_id, legal_id))
