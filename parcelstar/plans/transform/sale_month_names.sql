-- uses: sale_date_parts
SELECT record_no, month_name FROM sale_date_parts
