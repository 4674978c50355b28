-- uses: current_records
SELECT
    state,
    coalesce(county, 'Not available') AS county,
    tax_year,
    count(*) AS properties,
    sum(assessed) AS assessed_total,
    sum(paid) AS tax_total,
    sum(paid) / sum(assessed) AS effective_rate,
    sum(assessed) FILTER (earlier > 0) / sum(earlier) FILTER (earlier > 0) AS growth_factor
FROM (
    SELECT
        *,
        tax_assessment[tax_year::VARCHAR].value AS assessed,
        property_taxes[tax_year::VARCHAR].total AS paid,
        tax_assessment[(tax_year - 1)::VARCHAR].value AS earlier
    FROM (SELECT *, unnest([2021, 2022, 2023]) AS tax_year FROM current_records)
)
WHERE assessed > 0 AND paid > 0
GROUP BY 1, 2, 3
