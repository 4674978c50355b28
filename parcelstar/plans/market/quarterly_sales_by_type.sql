-- uses: dated_records
SELECT
    coalesce(property_type, 'Unknown') AS property_type,
    sale_year,
    count(*) FILTER (quarter(sale_date) = 1) AS q1_sales,
    count(*) FILTER (quarter(sale_date) = 2) AS q2_sales,
    count(*) FILTER (quarter(sale_date) = 3) AS q3_sales,
    count(*) FILTER (quarter(sale_date) = 4) AS q4_sales,
    avg(price) FILTER (quarter(sale_date) = 1) AS q1_avg_price,
    avg(price) FILTER (quarter(sale_date) = 2) AS q2_avg_price,
    avg(price) FILTER (quarter(sale_date) = 3) AS q3_avg_price,
    avg(price) FILTER (quarter(sale_date) = 4) AS q4_avg_price,
    count(*) / sum(count(*)) OVER (PARTITION BY sale_year) AS year_share
FROM dated_records
GROUP BY 1, 2
