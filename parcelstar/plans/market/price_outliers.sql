-- uses: rated_sales
SELECT
    property_id, state, sale_year, rate,
    median(rate) OVER market AS median_rate,
    count(*) OVER market AS peers,
    CASE WHEN rate > 8 * median_rate THEN 'high' WHEN rate < median_rate / 8 THEN 'low' END AS direction
FROM rated_sales
WINDOW market AS (PARTITION BY state, sale_year)
QUALIFY direction IS NOT NULL
