-- UTF-16 length: code points plus one more for each supplementary character.
SELECT path, line_no,
       CAST(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS length
FROM (SELECT DISTINCT path, line_no, value FROM reading_lines)
