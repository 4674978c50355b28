-- The records with a valid sale time.
-- uses: parsed_records
SELECT *, CASE WHEN last_sale_price > 0 THEN last_sale_price END AS price
FROM parsed_records
WHERE sale_time IS NOT NULL
