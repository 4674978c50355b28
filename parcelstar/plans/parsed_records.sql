-- Every record with its UTC sale time, its first owner and the order of its fetch.
SELECT *, sale_time::DATE AS sale_date, year(sale_time)::INT AS sale_year
FROM (
    SELECT
        * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at),
        CASE WHEN regexp_full_match(last_sale_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,9}'
                                                    || '(Z|[+-]((0\d|1[0-7]):?[0-5]\d|18:?00))')
             THEN try_cast(last_sale_date AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS sale_time,
        owner.names[1] AS owner_name,
        row_number() OVER (ORDER BY fetched_at, record_no) AS fetch_no
    FROM property_records
)
