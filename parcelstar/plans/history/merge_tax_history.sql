-- uses: parsed_records
WITH amounts AS (
    SELECT property_id, fetch_no, label, tax_assessment[label].value AS assessed, property_taxes[label].total AS paid
    FROM (
        SELECT *, unnest(list_concat(map_keys(tax_assessment), map_keys(property_taxes))) AS label
        FROM parsed_records
    )
    WHERE property_id <> '' AND label SIMILAR TO '[0-9]{4}'
),
years AS (
    SELECT
        property_id,
        try_cast(label AS INT) AS tax_year,
        arg_max(assessed, fetch_no) AS assessed_value,
        arg_max(paid, fetch_no) AS tax_paid,
        count(DISTINCT assessed) > 1 AS revised
    FROM amounts
    WHERE coalesce(assessed, paid) IS NOT NULL
    GROUP BY ALL
)
SELECT
    years.*,
    CASE WHEN years.assessed_value > 0 AND earlier.assessed_value > 0
         THEN years.assessed_value / earlier.assessed_value END AS growth_factor
FROM years
LEFT JOIN years AS earlier ON earlier.property_id = years.property_id AND earlier.tax_year = years.tax_year - 1
