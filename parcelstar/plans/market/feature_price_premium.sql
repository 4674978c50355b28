-- uses: rated_sales
WITH compared AS (
    SELECT
        if(json_valid(features), features, 'null') AS features,
        rate / median(rate) OVER (PARTITION BY state, county, sale_year) AS relative
    FROM rated_sales
    WHERE last_sale_price >= 1000
)
SELECT
    entry.key AS feature,
    entry.value ->> '$' AS feature_value,
    count(*) AS properties,
    exp(avg(ln(relative))) AS relative_price
FROM compared, json_each(features) AS entry
WHERE json_type(features) = 'OBJECT' AND entry.type IN ('VARCHAR', 'BOOLEAN')
GROUP BY ALL
