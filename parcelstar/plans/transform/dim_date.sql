-- uses: keyed_records
SELECT
    sale_time, sale_year, month(sale_time)::INT AS sale_month, monthname(sale_time) AS month_name,
    quarter(sale_time)::INT AS sale_quarter, date_id, min(record_no) AS first_record_no, count(*) AS record_count
FROM keyed_records
GROUP BY ALL
