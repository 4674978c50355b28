-- uses: dated_records
WITH existing AS (
    SELECT owner_id, coalesce(owner_name, '') AS owner_name, coalesce(owner_occupied, '') AS owner_occupied
    FROM staged_owners
    WHERE owner_id IS NOT NULL
    QUALIFY line_no = min(line_no) OVER (PARTITION BY owner_id)
),
incoming AS (
    SELECT
        coalesce(owner_name, '') AS owner_name,
        if(owner_occupied, '1.0', '0.0') AS owner_occupied,
        min(record_no) AS first_record_no,
        count(*) AS records
    FROM dated_records
    GROUP BY ALL
)
SELECT
    owner_id, owner_name, owner_occupied, false AS is_new,
    if(owner_id = min(owner_id) OVER (PARTITION BY owner_name, owner_occupied), coalesce(records, 0), 0) AS record_count
FROM existing LEFT JOIN incoming USING (owner_name, owner_occupied)
UNION ALL
SELECT
    (SELECT coalesce(max(owner_id), 0) FROM existing) + row_number() OVER (ORDER BY first_record_no),
    owner_name, owner_occupied, true, records
FROM incoming ANTI JOIN existing USING (owner_name, owner_occupied)
