-- uses: loaded_staged_facts
SELECT * EXCLUDE (line_no) FROM loaded_staged_facts
