SELECT seq, id, epoch_s, temperature, arrival_s,
       lag(seq) OVER (PARTITION BY id, epoch_s, temperature ORDER BY seq) AS repeats_seq
FROM sensor_readings
