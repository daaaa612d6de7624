SELECT seq, id, epoch_s,
       max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS max_temperature
FROM sensor_readings WHERE temperature IS NOT NULL
