-- Every usable name on a record's title in tidy form, with its place on the title.
SELECT record_no, place, trim(regexp_replace(lower(listed), ' +', ' ', 'g'), ' ') AS name
FROM (
    SELECT record_no, generate_subscripts(owner.names, 1) AS place, unnest(owner.names) AS listed
    FROM property_records
)
WHERE name NOT IN ('', 'unknown', 'not available')
