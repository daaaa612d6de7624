-- NaN test as text: DuckDB's isnan reads false under an IS NOT NULL filter.
SELECT seq, id, epoch_s, temperature,
       CASE WHEN NOT (CAST(temperature AS VARCHAR) LIKE '%nan') AND temperature > 30.0 THEN 'high' ELSE 'low' END AS label
FROM sensor_readings WHERE temperature IS NOT NULL
