-- NaN test as text: DuckDB's isnan reads false under an IS NOT NULL filter.
-- Jump alerts stamped with their reading's arrival, then rising alerts.
SELECT 'jump' AS kind, id, arrival_s AS alert_s, seq FROM (
  SELECT seq, id, temperature, arrival_s, lag(temperature) OVER (PARTITION BY id ORDER BY seq) AS prev_temp
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE prev_temp IS NOT NULL
  AND NOT (CAST(abs(temperature - prev_temp) AS VARCHAR) LIKE '%nan') AND abs(temperature - prev_temp) >= 10.0
UNION ALL
SELECT 'rise' AS kind, id, fire_s AS alert_s, CAST(NULL AS BIGINT) AS seq FROM ({rising_alert})
