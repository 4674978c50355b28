-- uses: dated_records
SELECT
    property_id,
    (row_number() OVER in_order)::INT AS sale_no,
    sale_time,
    price,
    first_seen,
    (sale_date - lag(sale_date) OVER in_order)::INT AS days_held,
    price / lag(price) OVER in_order AS price_factor
FROM (
    SELECT property_id, sale_time, sale_date, arg_max(price, fetch_no) AS price, min(fetched_at) AS first_seen
    FROM dated_records
    WHERE property_id <> ''
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY property_id ORDER BY sale_time)
