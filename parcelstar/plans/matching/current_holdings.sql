-- Each property's current record, once for every distinct name on its title.
-- uses: current_records, tidy_names
SELECT * FROM current_records JOIN (SELECT DISTINCT record_no, name FROM tidy_names) USING (record_no)
