-- Every sensor's newest number at each full minute, less than ten minutes old.
SELECT id, mark_s, temperature, mark_s - epoch_s AS age_s FROM (
  SELECT id, mark_s, epoch_s, temperature,
         row_number() OVER (PARTITION BY id, mark_s ORDER BY epoch_s DESC, seq DESC) AS nth
  FROM (
    SELECT id, seq, epoch_s, temperature, CAST(((epoch_s + 59) // 60 + k) * 60 AS BIGINT) AS mark_s
    FROM sensor_readings CROSS JOIN generate_series(0, 9) AS g(k)
    WHERE temperature IS NOT NULL AND NOT (CAST(temperature AS VARCHAR) LIKE '%nan'))
  WHERE epoch_s > mark_s - 600)
WHERE nth = 1
