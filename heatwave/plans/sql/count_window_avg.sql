SELECT seq, id, avg_temp FROM (
  SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS n,
         avg(temperature) OVER (PARTITION BY id ORDER BY seq ROWS 9 PRECEDING) AS avg_temp
  FROM sensor_readings WHERE temperature IS NOT NULL)
WHERE n % 2 = 0
