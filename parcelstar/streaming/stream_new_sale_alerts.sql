-- uses: dated_records
SELECT
    record_no, property_id, sale_time,
    max(sale_time) OVER (PARTITION BY property_id ORDER BY record_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS previous_sale_time,
    last_sale_price, owner_name
FROM dated_records
WHERE property_id <> ''
QUALIFY sale_time > previous_sale_time
