-- uses: parsed_records
WITH members AS (
    SELECT sale_time, row_number() OVER (ORDER BY min(record_no)) AS date_id FROM parsed_records GROUP BY sale_time
)
SELECT members.sale_time, date_id, record_no, last_sale_price
FROM members
LEFT JOIN parsed_records ON members.sale_time IS NOT DISTINCT FROM parsed_records.sale_time AND last_sale_price > 0
