-- NaN test as text: DuckDB's isnan reads false under an IS NOT NULL filter.
SELECT seq, id, CASE WHEN hi THEN temperature END AS temperature,
       CASE WHEN hi THEN 'high temp warning' ELSE 'low temp warning' END AS message
FROM (SELECT *, CASE WHEN CAST(temperature AS VARCHAR) LIKE '%nan' THEN false ELSE temperature > 30.0 END AS hi
      FROM sensor_readings WHERE temperature IS NOT NULL)
