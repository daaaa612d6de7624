WITH s AS (SELECT line_id, CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(rtrim(value, ' '), ' ') END AS words FROM text_lines),
t AS (SELECT line_id, CAST(unnest(range(len(words))) AS INTEGER) AS pos, unnest(words) AS word FROM s)
SELECT line_id, pos, word, row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count FROM t
