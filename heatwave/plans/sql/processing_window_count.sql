SELECT id, arrival_s - arrival_s % 15 AS window_start_s, arrival_s - arrival_s % 15 + 15 AS window_end_s,
       count(*) AS row_count
FROM sensor_readings GROUP BY id, arrival_s - arrival_s % 15
