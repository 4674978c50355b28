-- uses: sale_date_parts
SELECT record_no, sale_quarter FROM sale_date_parts
