SELECT id, (arrival_s - arrival_s % 15 + 15) * 1000 AS window_end_ms, count(*) AS row_count
FROM sensor_readings GROUP BY id, arrival_s - arrival_s % 15
