-- Every flat record with its defaults.
-- uses: flat_records
SELECT * REPLACE (
    coalesce(bedrooms, 0) AS bedrooms,
    coalesce(bathrooms, 0) AS bathrooms,
    coalesce(square_footage, 0) AS square_footage,
    coalesce(lot_size, 0) AS lot_size,
    coalesce(year_built, 0) AS year_built,
    coalesce(last_sale_price, 0) AS last_sale_price,
    (owner_occupied IS TRUE)::DOUBLE AS owner_occupied,
    coalesce(address_line2, 'Unknown') AS address_line2,
    coalesce(assessor_id, 'Unknown') AS assessor_id,
    coalesce(property_type, 'Unknown') AS property_type,
    coalesce(zoning, 'Unknown') AS zoning,
    coalesce(county, 'Not available') AS county,
    coalesce(legal_description, 'Not available') AS legal_description,
    coalesce(subdivision, 'Not available') AS subdivision,
    coalesce(features, 'None') AS features
)
FROM flat_records
