-- An alert 60 seconds after a reading, unless the sensor's next one arrives earlier.
SELECT id, arrival_s + 60 AS fire_s, seq AS last_seq FROM (
  SELECT id, seq, arrival_s, lead(arrival_s) OVER (PARTITION BY id ORDER BY seq) AS next_s,
         max(arrival_s) OVER () AS end_s
  FROM sensor_readings)
WHERE arrival_s + 60 <= end_s AND (next_s IS NULL OR next_s >= arrival_s + 60)
