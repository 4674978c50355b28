-- uses: sale_date_parts
SELECT record_no, sale_year FROM sale_date_parts
