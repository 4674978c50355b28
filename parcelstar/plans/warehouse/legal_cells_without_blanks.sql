SELECT
    line_no,
    CASE WHEN legal_description NOT IN ('', ' ', 'Not available') THEN legal_description END AS legal_description,
    CASE WHEN subdivision NOT IN ('', ' ', 'Not available') THEN subdivision END AS subdivision,
    legal_id
FROM staged_legal
