-- uses: current_records
WITH RECURSIVE homes AS (
    SELECT record_no, features FROM current_records WHERE try(json_type(features)) = 'OBJECT'
),
total AS (SELECT count(*) AS n FROM homes),
items AS (
    SELECT record_no, item, count(*) OVER (PARTITION BY item) / n AS part
    FROM total, (
        SELECT DISTINCT record_no, entry.key || '=' || (entry.value ->> '$') AS item
        FROM homes, json_each(features) AS entry
        WHERE entry.type = 'VARCHAR' OR entry.value::VARCHAR = 'true'
    )
    QUALIFY 20 * count(*) OVER (PARTITION BY item) >= n
),
subsets (record_no, members, chance) AS (
    SELECT record_no, [item], part FROM items
    UNION ALL
    SELECT record_no, list_append(members, item), chance * part
    FROM subsets JOIN items USING (record_no)
    WHERE item > members[-1]
)
SELECT
    array_to_string(members, ' | ') AS bundle,
    len(members)::INT AS item_count,
    count(*) AS properties,
    count(*) / n AS support,
    count(*) / n / any_value(chance) AS lift
FROM subsets, total
GROUP BY members, n
HAVING 20 * count(*) >= n
