-- uses: dated_records
SELECT
    (4 - grouping(state) - grouping(county) - grouping(city) - grouping(zip_code))::INT AS depth,
    state, county, city, zip_code,
    count(*) AS sales,
    count(DISTINCT property_id) FILTER (property_id <> '') AS properties,
    avg(price) AS avg_price,
    avg(square_footage) FILTER (square_footage > 0) AS avg_square_footage,
    avg(bedrooms) FILTER (bedrooms > 0) AS avg_bedrooms
FROM (SELECT * REPLACE (coalesce(county, 'Not available') AS county) FROM dated_records)
GROUP BY ROLLUP (state, county, city, zip_code)
HAVING count(*) > 0
