-- NaN test as text: DuckDB's isnan reads false under an IS NOT NULL filter.
SELECT seq, id, temperature,
       CASE WHEN NOT (CAST(temperature AS VARCHAR) LIKE '%nan') AND temperature > 30.0 THEN 'main' ELSE 'lowTemp' END AS output
FROM sensor_readings WHERE temperature IS NOT NULL
