-- The current sales with a known price and floor area, and their price per square foot.
-- uses: current_records
SELECT *, last_sale_price / square_footage AS rate
FROM current_records
WHERE sale_time IS NOT NULL AND last_sale_price > 0 AND square_footage > 0
