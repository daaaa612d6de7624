WITH l AS (SELECT id, temperature AS temp FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn
  FROM sensor_readings WHERE temperature IS NOT NULL) WHERE rn = 1)
SELECT id, temp FROM l
UNION ALL
SELECT id, temp FROM sensor_temp WHERE id NOT IN (SELECT id FROM l)
