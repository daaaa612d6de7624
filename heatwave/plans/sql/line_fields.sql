WITH l AS (SELECT DISTINCT path, line_no, value FROM reading_lines),
s AS (SELECT path, line_no,
        CASE WHEN value = '' THEN ['']
             WHEN rtrim(value, ',') = '' THEN CAST([] AS VARCHAR[])
             ELSE string_split(rtrim(value, ','), ',') END AS parts FROM l)
SELECT path, line_no, CAST(unnest(range(len(parts))) AS INTEGER) AS pos, unnest(parts) AS field FROM s
