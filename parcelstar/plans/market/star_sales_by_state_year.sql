-- uses: sales_by_state_year
SELECT * FROM sales_by_state_year
