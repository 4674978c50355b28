-- uses: response_elements
WITH leaves AS (
    SELECT
        response_id,
        array_index,
        leaf.fullkey AS path,
        CASE WHEN leaf.type = 'VARCHAR' THEN leaf.value ->> '$' END AS word,
        CASE WHEN leaf.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN leaf.value::DOUBLE END AS amount,
        CASE WHEN leaf.type IN ('BIGINT', 'UBIGINT') THEN try_cast(leaf.value AS INT) END AS whole,
        CASE WHEN leaf.type = 'BOOLEAN' THEN leaf.value::BOOLEAN END AS flag,
        CASE WHEN leaf.fullkey = '$.features' AND leaf.type <> 'NULL' THEN json_normalize(leaf.value) END AS features
    FROM response_elements, json_tree(element) AS leaf
    WHERE is_record
)
SELECT
    response_id,
    array_index,
    max(word) FILTER (path = '$.id') AS property_id,
    max(word) FILTER (path = '$.formattedAddress') AS formatted_address,
    max(word) FILTER (path = '$.addressLine2') AS address_line2,
    max(word) FILTER (path = '$.city') AS city,
    max(word) FILTER (path = '$.state') AS state,
    max(word) FILTER (path = '$.zipCode') AS zip_code,
    max(word) FILTER (path = '$.county') AS county,
    max(amount) FILTER (path = '$.latitude') AS latitude,
    max(amount) FILTER (path = '$.longitude') AS longitude,
    max(amount) FILTER (path = '$.bedrooms') AS bedrooms,
    max(amount) FILTER (path = '$.bathrooms') AS bathrooms,
    max(amount) FILTER (path = '$.squareFootage') AS square_footage,
    max(amount) FILTER (path = '$.lotSize') AS lot_size,
    max(whole) FILTER (path = '$.yearBuilt') AS year_built,
    max(word) FILTER (path = '$.propertyType') AS property_type,
    max(word) FILTER (path = '$.zoning') AS zoning,
    max(word) FILTER (path = '$.assessorID') AS assessor_id,
    max(word) FILTER (path = '$.legalDescription') AS legal_description,
    max(word) FILTER (path = '$.subdivision') AS subdivision,
    max(amount) FILTER (path = '$.lastSalePrice') AS last_sale_price,
    max(word) FILTER (path = '$.lastSaleDate') AS last_sale_date,
    max(flag) FILTER (path = '$.ownerOccupied') AS owner_occupied,
    regexp_replace(max(features), '(\d)\.0([,}\]]|$)', '\1\2', 'g') AS features,
    max(word) FILTER (path = '$.owner.names[0]') AS owner_name,
    max(amount) FILTER (replace(path, '"', '') = '$.taxAssessment.2021.value') AS tax_assessment_2021,
    max(amount) FILTER (replace(path, '"', '') = '$.propertyTaxes.2021.total') AS property_taxes_2021,
    max(amount) FILTER (replace(path, '"', '') = '$.taxAssessment.2022.value') AS tax_assessment_2022,
    max(amount) FILTER (replace(path, '"', '') = '$.propertyTaxes.2022.total') AS property_taxes_2022,
    max(amount) FILTER (replace(path, '"', '') = '$.taxAssessment.2023.value') AS tax_assessment_2023,
    max(amount) FILTER (replace(path, '"', '') = '$.propertyTaxes.2023.total') AS property_taxes_2023
FROM leaves
GROUP BY response_id, array_index
