SELECT fact_id, count(*) AS line_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM staged_facts
GROUP BY fact_id
HAVING count(*) > 1 OR fact_id IS NULL
