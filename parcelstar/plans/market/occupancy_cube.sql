-- uses: dated_records
SELECT
    (4 * grouping(state) + 2 * grouping(property_type) + grouping(bedroom_band))::INT AS rolled_up,
    state, property_type, bedroom_band,
    count(*) AS sales,
    count(*) FILTER (owner_occupied IS NULL) AS flag_missing,
    count(*) FILTER (owner_occupied) / count(*) AS occupied_share,
    avg(price) AS avg_price
FROM (
    SELECT
        * REPLACE (coalesce(property_type, 'Unknown') AS property_type),
        least(5, greatest(0, floor(coalesce(bedrooms, 0))))::INT AS bedroom_band
    FROM dated_records
)
GROUP BY CUBE (state, property_type, bedroom_band)
HAVING count(*) > 0
