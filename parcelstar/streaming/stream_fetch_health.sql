-- uses: distinct_responses
SELECT
    time_bucket(INTERVAL 15 MINUTE, fetched_at AT TIME ZONE 'UTC') - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS responses,
    count(*) FILTER (NOT good) AS failures,
    count(*) FILTER (status_code = 429) AS throttled,
    avg(latency_ms) AS avg_latency_ms,
    max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM distinct_responses)
GROUP BY 1
