-- Each response once, with whether it is good.
SELECT *, coalesce(status_code = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' END, false) AS good
FROM (SELECT DISTINCT * FROM api_responses)
