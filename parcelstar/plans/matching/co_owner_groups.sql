-- uses: current_holdings
WITH RECURSIVE links AS (
    SELECT DISTINCT a.name, b.name AS other FROM current_holdings AS a JOIN current_holdings AS b USING (record_no)
),
reached (name, origin) AS (
    SELECT name, name FROM links GROUP BY name HAVING name = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links USING (name) WHERE origin < other
),
members AS (SELECT name, min(origin) AS group_name FROM reached GROUP BY name),
totals AS (
    SELECT group_name, count(DISTINCT name) AS group_size, count(DISTINCT property_id) AS group_properties
    FROM members JOIN current_holdings USING (name)
    GROUP BY group_name
)
SELECT name AS owner_name, group_name, group_size, group_properties FROM members JOIN totals USING (group_name)
