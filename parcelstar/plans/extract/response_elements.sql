-- Every element of a good response.
-- uses: distinct_responses
SELECT *, coalesce(json_type(element) = 'OBJECT', false) AS is_record
FROM (
    SELECT response_id, snapshot_date, unnest(range(len(elements)))::INT AS array_index, unnest(elements) AS element
    FROM (SELECT *, CASE WHEN good THEN json_extract(body, '$[*]') END AS elements FROM distinct_responses)
)
