-- uses: current_records
WITH subjects AS (FROM current_records WHERE located),
pairs AS (
    SELECT
        s.property_id,
        c.property_id AS comp_property_id,
        round(2 * 6371000 * asin(least(1, sqrt(
            sin(radians(c.latitude - s.latitude) / 2) ** 2
            + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ** 2
        ))))::INT AS distance_m,
        c.last_sale_price AS comp_price,
        c.sale_time,
        c.record_no
    FROM subjects AS s
    JOIN subjects AS c ON c.property_type = s.property_type AND abs(c.latitude - s.latitude) < 0.01
    WHERE c.property_id <> s.property_id AND c.sale_time IS NOT NULL AND c.last_sale_price >= 1000
)
SELECT
    property_id,
    row_number() OVER (PARTITION BY property_id ORDER BY distance_m, sale_time DESC, record_no)::INT AS comp_rank,
    comp_property_id, distance_m, comp_price
FROM pairs
WHERE distance_m <= 1000
QUALIFY comp_rank <= 5
