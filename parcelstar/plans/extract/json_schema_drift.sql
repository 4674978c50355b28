-- uses: response_elements
SELECT
    field.key AS field_name,
    CASE WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         WHEN field.type = 'VARCHAR' THEN 'string'
         ELSE lower(field.type) END AS json_type,
    count(*) AS record_count,
    min(snapshot_date) AS first_snapshot,
    max(snapshot_date) AS last_snapshot,
    field.key IN (
        'id', 'formattedAddress', 'addressLine2', 'city', 'state', 'zipCode', 'county', 'latitude', 'longitude',
        'bedrooms', 'bathrooms', 'squareFootage', 'lotSize', 'yearBuilt', 'propertyType', 'zoning', 'assessorID',
        'legalDescription', 'subdivision', 'lastSalePrice', 'lastSaleDate', 'ownerOccupied', 'features',
        'taxAssessment', 'propertyTaxes', 'owner'
    ) AS is_known
FROM response_elements, json_each(element) AS field
WHERE is_record
GROUP BY ALL
