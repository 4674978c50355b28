-- uses: response_elements
SELECT
    CASE WHEN NOT good THEN 'failed_responses' WHEN is_record THEN 'raw_records' ELSE 'skipped_elements' END
        AS table_name,
    snapshot_date,
    count(*) AS lines,
    count(DISTINCT response_id) AS responses
FROM distinct_responses LEFT JOIN response_elements USING (response_id, snapshot_date)
GROUP BY ALL
