-- Every record with canonical features text and one column per tax amount.
-- uses: parsed_records
SELECT
    * REPLACE (
        CASE WHEN json_valid(features)
             THEN nullif(regexp_replace(json_normalize(features), '(\d)\.0([,}\]]|$)', '\1\2', 'g'), 'null')
        END AS features
    ),
    tax_assessment['2021'].value AS tax_assessment_2021,
    property_taxes['2021'].total AS property_taxes_2021,
    tax_assessment['2022'].value AS tax_assessment_2022,
    property_taxes['2022'].total AS property_taxes_2022,
    tax_assessment['2023'].value AS tax_assessment_2023,
    property_taxes['2023'].total AS property_taxes_2023
FROM parsed_records
