-- uses: full_star_facts
SELECT * EXCLUDE (record_no) FROM full_star_facts
