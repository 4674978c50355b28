-- Two names are one edit apart if they are equal once the first differing code point is skipped.
-- uses: tidy_names
WITH owners AS (
    SELECT zip_code, name, string_split(name, '') AS points, count(*) AS records
    FROM property_records JOIN tidy_names USING (record_no)
    WHERE place = 1 AND zip_code <> ''
    GROUP BY zip_code, name
),
pairs AS (
    SELECT
        zip_code, a.name AS name_a, b.name AS name_b, a.records AS records_a, b.records AS records_b,
        a.points AS x,
        b.points AS y,
        [i FOR i IN range(1, len(a.points) + 2) IF a.points[i] IS DISTINCT FROM b.points[i]][1] AS cut
    FROM owners AS a JOIN owners AS b USING (zip_code)
    WHERE a.name < b.name AND abs(len(a.points) - len(b.points)) <= 1 AND levenshtein(a.name, b.name) <= 4
)
SELECT zip_code, name_a, name_b, records_a, records_b
FROM pairs
WHERE x[cut + 1:] = y[cut + 1:] OR x[cut:] = y[cut + 1:] OR x[cut + 1:] = y[cut:]
