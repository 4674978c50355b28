-- uses: staged_lines
SELECT
    line_no, fact_id, date_id, owner_id, features_id, location_id, legal_id,
    amounts['bedrooms'] AS bedrooms,
    amounts['square_footage'] AS square_footage,
    amounts['tax_assessment_2021'] AS tax_assessment_2021,
    amounts['property_taxes_2021'] AS property_taxes_2021,
    amounts['tax_assessment_2022'] AS tax_assessment_2022,
    amounts['property_taxes_2022'] AS property_taxes_2022,
    amounts['tax_assessment_2023'] AS tax_assessment_2023,
    amounts['property_taxes_2023'] AS property_taxes_2023,
    amounts['bathrooms'] AS bathrooms,
    amounts['lot_size'] AS lot_size,
    amounts['last_sale_price'] AS last_sale_price,
    amounts['longitude'] AS longitude,
    amounts['latitude'] AS latitude
FROM staged_facts JOIN staged_lines USING (line_no)
WHERE table_name = 'staged_facts'
