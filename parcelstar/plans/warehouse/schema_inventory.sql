-- uses: load_staged_star
SELECT table_name, count(*) FILTER (outcome = 'loaded') AS row_count FROM load_staged_star GROUP BY table_name
