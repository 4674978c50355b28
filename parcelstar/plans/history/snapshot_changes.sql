-- uses: parsed_records
WITH shown AS (
    FROM parsed_records
    WHERE property_id <> ''
    QUALIFY fetch_no = max(fetch_no) OVER (PARTITION BY snapshot_date, property_id)
),
days AS (
    SELECT snapshot_date AS day, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS day_before
    FROM (SELECT DISTINCT snapshot_date FROM property_records)
    QUALIFY day_before IS NOT NULL
),
compared AS (
    SELECT
        day AS snapshot_date,
        property_id,
        CASE WHEN o.record_no IS NULL THEN 'added' WHEN n.record_no IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            if(o.last_sale_price IS DISTINCT FROM n.last_sale_price, 'last_sale_price', NULL),
            if(o.owner_name IS DISTINCT FROM n.owner_name, 'owner_name', NULL),
            if(o.owner_occupied IS DISTINCT FROM n.owner_occupied, 'owner_occupied', NULL),
            if(o.sale_time IS DISTINCT FROM n.sale_time, 'sale_time', NULL)
        ) END AS changed_fields,
        o.record_no AS old_record_no,
        n.record_no AS new_record_no
    FROM (FROM shown JOIN days ON snapshot_date = day_before) AS o
    FULL JOIN (FROM shown JOIN days ON snapshot_date = day) AS n USING (day, property_id)
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
