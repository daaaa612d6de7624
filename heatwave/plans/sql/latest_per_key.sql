SELECT id, seq, epoch_s, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE rn = 1
