-- uses: rated_sales
SELECT
    sale.property_id,
    sale.zip_code,
    sale.sale_date,
    count(earlier.rate) AS prior_sales,
    sum(earlier.last_sale_price) / sum(earlier.square_footage) AS prior_rate,
    any_value(sale.rate) / prior_rate AS relative_price
FROM rated_sales AS sale
LEFT JOIN rated_sales AS earlier
    ON earlier.zip_code = sale.zip_code AND sale.sale_date - earlier.sale_date BETWEEN 1 AND 365
WHERE sale.zip_code <> ''
GROUP BY 1, 2, 3
