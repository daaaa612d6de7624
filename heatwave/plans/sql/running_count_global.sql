SELECT seq, row_number() OVER (ORDER BY seq) AS running_count FROM sensor_readings
