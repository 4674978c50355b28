-- Every row of the compact export's files with its cells. The header is line 0.
SELECT
    file_id,
    target_table,
    line_no,
    [
        if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
FROM (
    SELECT file_id, target_table, unnest(range(len(texts))) AS line_no, unnest(texts) AS text
    FROM (
        SELECT *, regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS texts
        FROM compact_csv_files
    )
)
