-- uses: current_records
SELECT
    state,
    county,
    row_number() OVER (PARTITION BY state, county ORDER BY last_sale_price DESC, sale_time DESC, record_no)::INT
        AS price_rank,
    property_id, formatted_address, owner_name, sale_time, last_sale_price
FROM (SELECT * REPLACE (coalesce(county, 'Not available') AS county) FROM current_records)
WHERE sale_time IS NOT NULL AND last_sale_price > 0
QUALIFY price_rank <= 10
