-- uses: rated_sales
SELECT
    zip_code,
    sale_year,
    count(*) AS properties,
    quantile_cont(rate, 0.25) AS p25,
    quantile_cont(rate, 0.5) AS p50,
    quantile_cont(rate, 0.75) AS p75
FROM rated_sales
GROUP BY zip_code, sale_year
