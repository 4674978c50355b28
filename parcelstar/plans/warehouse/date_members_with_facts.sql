-- uses: typed_fact_lines
SELECT row_key AS date_id, day AS last_sale_date, facts.line_no AS fact_line_no, fact_id, last_sale_price
FROM staged_lines LEFT JOIN typed_fact_lines AS facts ON row_key = facts.date_id
WHERE table_name = 'staged_dates' AND is_first
