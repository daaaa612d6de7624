SELECT seq, id, row_number() OVER (PARTITION BY id ORDER BY seq) AS running_count FROM sensor_readings
