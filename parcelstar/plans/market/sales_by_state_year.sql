-- uses: dated_records
SELECT
    state,
    sale_year,
    count(*) AS sales,
    count(price) AS priced_sales,
    coalesce(sum(price), 0) AS total_price,
    avg(price) AS avg_price
FROM dated_records
GROUP BY state, sale_year
