-- uses: current_records
SELECT
    state,
    sale_year,
    count(*) AS properties,
    count(*) FILTER (last_sale_price > 0) AS priced,
    coalesce(sum(last_sale_price) FILTER (last_sale_price > 0), 0) AS total_price,
    max(last_sale_price) FILTER (last_sale_price > 0) AS max_price
FROM current_records
WHERE sale_time IS NOT NULL
GROUP BY state, sale_year
