WITH s AS (SELECT CASE WHEN value = '' THEN ['']
                       WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[])
                       ELSE string_split(rtrim(value, ' '), ' ') END AS words FROM text_lines)
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM s) GROUP BY word
