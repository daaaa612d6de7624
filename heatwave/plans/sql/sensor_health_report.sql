-- One line per sensor, from the results of the jump, rising and late queries.
WITH steps AS (
  SELECT id, temperature, arrival_s, arrival_s - lag(arrival_s) OVER (PARTITION BY id ORDER BY seq) AS silence
  FROM sensor_readings),
sent AS (
  SELECT id, count(*) AS readings,
         sum(CASE WHEN temperature IS NULL OR CAST(temperature AS VARCHAR) LIKE '%nan' THEN 1 ELSE 0 END) AS without_value,
         coalesce(max(silence), 0) AS longest_silence_s, max(arrival_s) AS last_arrival_s
  FROM steps GROUP BY id),
ids AS (SELECT id FROM sensor_temp UNION SELECT id FROM sensor_readings)
SELECT ids.id, coalesce(readings, 0) AS readings, coalesce(CAST(without_value AS BIGINT), 0) AS without_value,
       coalesce(j.n, 0) AS jump_alerts, coalesce(r.n, 0) AS rising_alerts, coalesce(l.n, 0) AS too_late,
       longest_silence_s, last_arrival_s
FROM ids LEFT JOIN sent ON sent.id = ids.id
LEFT JOIN (SELECT id, count(*) AS n FROM ({jump_alert}) AS a GROUP BY id) AS j ON j.id = ids.id
LEFT JOIN (SELECT id, count(*) AS n FROM ({rising_alert}) AS b GROUP BY id) AS r ON r.id = ids.id
LEFT JOIN (SELECT id, count(*) AS n FROM ({late_side_output}) AS c GROUP BY id) AS l ON l.id = ids.id
