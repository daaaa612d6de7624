SELECT seq, id, temperature FROM sensor_readings WHERE id = 'sensor_6'
