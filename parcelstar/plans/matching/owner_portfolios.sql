-- uses: current_holdings
SELECT
    name AS owner_name,
    count(*) AS properties,
    count(*) FILTER (on_title > 1) AS shared,
    count(DISTINCT state) AS states,
    sum(tax_assessment['2023'].value) AS assessed_2023,
    min(sale_time) AS first_sale,
    max(sale_time) AS last_sale
FROM (SELECT *, count(*) OVER (PARTITION BY property_id) AS on_title FROM current_holdings)
GROUP BY name
HAVING count(*) >= 2
