-- The existing members that each delete request names.
-- uses: staged_lines
SELECT *
FROM (FROM delete_requests UNPIVOT (row_key FOR key_column IN (date_id, owner_id, features_id, location_id, legal_id)))
SEMI JOIN staged_lines USING (key_column, row_key)
