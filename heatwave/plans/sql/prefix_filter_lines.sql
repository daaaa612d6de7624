SELECT path, line_no, value FROM (SELECT DISTINCT path, line_no, value FROM reading_lines)
WHERE starts_with(value, 'sensor_1')
