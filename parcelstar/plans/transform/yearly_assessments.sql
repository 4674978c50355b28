-- uses: flat_records
SELECT record_no, tax_assessment_2021, tax_assessment_2022, tax_assessment_2023 FROM flat_records
