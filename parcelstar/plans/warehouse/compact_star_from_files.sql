-- uses: compact_star_facts
SELECT facts.* REPLACE (sale_date AS last_sale_date), county, property_type, monthname(sale_time) AS month_name
FROM compact_star_facts AS facts JOIN filled_records USING (record_no)
WHERE (length(county) > 300 OR length(formatted_address) > 300 OR length(state) > 200 OR length(city) > 200) IS NOT TRUE
