-- uses: flat_records
SELECT record_no, property_taxes_2021, property_taxes_2022, property_taxes_2023 FROM flat_records
