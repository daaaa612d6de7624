-- NaN test as text: DuckDB's isnan reads false under an IS NOT NULL filter.
-- Consecutive readings of a sensor differing by at least 10 degrees.
SELECT seq, id, prev_temp, temperature FROM (
  SELECT seq, id, temperature, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temp
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE prev_temp IS NOT NULL
  AND NOT (CAST(abs(temperature - prev_temp) AS VARCHAR) LIKE '%nan') AND abs(temperature - prev_temp) >= 10.0
