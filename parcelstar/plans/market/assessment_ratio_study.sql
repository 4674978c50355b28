-- uses: current_records
WITH sales AS (
    SELECT state, coalesce(county, 'Not available') AS county, last_sale_price, tax_assessment[label].value AS assessed
    FROM (SELECT *, unnest(map_keys(tax_assessment)) AS label FROM current_records)
    WHERE last_sale_price >= 1000
        AND label SIMILAR TO '[0-9]{4}' AND try_cast(label AS INT) <= sale_year AND assessed > 0
    QUALIFY label = max(label) OVER (PARTITION BY property_id)
)
SELECT
    state,
    county,
    count(*) AS sales,
    median_ratio,
    sum(assessed) / sum(last_sale_price) AS weighted_ratio,
    avg(abs(assessed / last_sale_price - median_ratio)) / median_ratio AS dispersion
FROM (SELECT *, median(assessed / last_sale_price) OVER (PARTITION BY state, county) AS median_ratio FROM sales)
GROUP BY state, county, median_ratio
