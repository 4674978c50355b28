-- uses: sale_date_parts
SELECT record_no, sale_month FROM sale_date_parts
