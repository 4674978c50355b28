-- uses: response_elements
WITH calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM api_responses
),
sizes AS (
    SELECT response_id, count(*) FILTER (is_record) AS records, count(*) FILTER (NOT is_record) AS strays
    FROM response_elements
    GROUP BY response_id
)
SELECT
    snapshot_date,
    count(response_id) AS responses,
    count(response_id) FILTER (status_code IS NULL) AS timeouts,
    count(*) FILTER (status_code <> 200) AS http_errors,
    count(*) FILTER (status_code = 200 AND NOT good) AS bad_bodies,
    count(*) FILTER (good) AS good,
    coalesce(sum(record_limit), 0)::BIGINT AS records_asked,
    coalesce(sum(records), 0)::BIGINT AS records_received,
    coalesce(sum(strays), 0)::BIGINT AS stray_elements
FROM calendar LEFT JOIN distinct_responses USING (snapshot_date) LEFT JOIN sizes USING (response_id)
GROUP BY snapshot_date
