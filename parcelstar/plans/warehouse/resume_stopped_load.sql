-- uses: load_staged_star
SELECT
    table_name,
    if(table_name IN ('staged_owners', 'staged_legal', 'staged_features'), 1, 2) AS committed_in_run,
    count(*) FILTER (outcome = 'loaded') AS loaded_rows,
    count(DISTINCT row_key) FILTER (outcome = 'loaded') AS distinct_keys,
    count(*) FILTER (outcome <> 'loaded') AS quarantined_rows
FROM load_staged_star
GROUP BY table_name
