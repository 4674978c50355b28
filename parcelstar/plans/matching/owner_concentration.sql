-- uses: current_records, tidy_names
SELECT
    zip_code,
    sum(held)::BIGINT AS properties,
    count(*) AS owners,
    first(name ORDER BY held DESC, name) AS top_owner,
    max(part) AS top_share,
    sum(part * part) AS concentration
FROM (
    SELECT zip_code, name, count(*) AS held, count(*) / sum(count(*)) OVER (PARTITION BY zip_code) AS part
    FROM current_records JOIN tidy_names USING (record_no)
    WHERE place = 1 AND zip_code <> ''
    GROUP BY zip_code, name
)
GROUP BY zip_code
