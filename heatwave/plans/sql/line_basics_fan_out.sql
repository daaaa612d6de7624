WITH l AS (SELECT DISTINCT path, line_no, value FROM reading_lines),
s AS (SELECT CASE WHEN value = '' THEN 1 WHEN rtrim(value, ',') = '' THEN 0
                  ELSE len(string_split(rtrim(value, ','), ',')) END AS n, value FROM l)
SELECT 'lengths' AS branch, count(*) AS rows FROM l
UNION ALL SELECT 'fields', sum(n) FROM s
UNION ALL SELECT 'prefix', count(*) FROM l WHERE starts_with(value, 'sensor_1')
