-- uses: parsed_records
SELECT
    record_no,
    CASE WHEN last_sale_date IS NULL OR last_sale_date = 'Not available' THEN 'missing'
         WHEN sale_time IS NULL THEN 'unparsable'
         ELSE 'ok' END AS date_status,
    sale_time,
    sale_year,
    month(sale_time)::INT AS sale_month,
    monthname(sale_time) AS month_name,
    quarter(sale_time)::INT AS sale_quarter
FROM parsed_records
