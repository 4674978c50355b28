-- Every fact of the daily job with its members' attributes, and whether it passes the load.
-- uses: read_json_records
WITH cleaned AS (
    SELECT
        * REPLACE (
            (owner_occupied IS TRUE)::DOUBLE AS owner_occupied,
            coalesce(property_type, 'Unknown') AS property_type,
            coalesce(zoning, 'Unknown') AS zoning,
            coalesce(county, 'Not available') AS county,
            coalesce(legal_description, 'Not available') AS legal_description,
            coalesce(subdivision, 'Not available') AS subdivision,
            coalesce(features, 'None') AS features
        ),
        try_cast(last_sale_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS sale_time,
        dense_rank() OVER (ORDER BY response_id) * 2147483648 + array_index AS fact_id
    FROM read_json_records
    WHERE sale_time IS NOT NULL AND regexp_full_match(
        last_sale_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,9}(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))'
    )
),
firsts AS (
    SELECT
        *,
        min(fact_id) OVER (PARTITION BY sale_time) AS first_of_date,
        min(fact_id) OVER (PARTITION BY owner_name, owner_occupied) AS first_of_owner,
        min(fact_id) OVER (PARTITION BY features, property_type, zoning) AS first_of_features,
        min(fact_id) OVER (PARTITION BY county, zip_code, formatted_address, state, city) AS first_of_location,
        min(fact_id) OVER (PARTITION BY legal_description, subdivision) AS first_of_legal,
        [
            CASE WHEN cell NOT IN ('', ' ', 'Not available') THEN cell END
            FOR cell IN [owner_name, features, property_type, zoning, county, zip_code, formatted_address, state, city,
                         legal_description, subdivision]
        ] AS texts
    FROM cleaned
)
SELECT
    response_id,
    array_index,
    fact_id,
    dense_rank() OVER (ORDER BY first_of_date) AS date_id,
    dense_rank() OVER (ORDER BY first_of_owner) AS owner_id,
    dense_rank() OVER (ORDER BY first_of_features) AS features_id,
    dense_rank() OVER (ORDER BY first_of_location) AS location_id,
    dense_rank() OVER (ORDER BY first_of_legal) AS legal_id,
    coalesce(bedrooms, 0) AS bedrooms,
    coalesce(square_footage, 0) AS square_footage,
    COLUMNS('_202\d$'),
    coalesce(bathrooms, 0) AS bathrooms,
    coalesce(lot_size, 0) AS lot_size,
    coalesce(last_sale_price, 0) AS last_sale_price,
    longitude,
    latitude,
    sale_time::DATE AS last_sale_date,
    texts[1] AS owner_name, owner_occupied, texts[2] AS features, texts[3] AS property_type, texts[4] AS zoning,
    texts[5] AS county, texts[6] AS zip_code, texts[7] AS formatted_address, texts[8] AS state, texts[9] AS city,
    texts[10] AS legal_description, texts[11] AS subdivision,
    (length(texts[5]) > 300 OR length(texts[8]) > 200 OR length(texts[9]) > 200) IS NOT TRUE AS is_loaded
FROM firsts
