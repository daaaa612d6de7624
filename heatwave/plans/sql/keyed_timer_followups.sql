-- Distinct (sensor, arrival + 1 s) follow-ups due by the last arrival.
SELECT id, arrival_s + 1 AS fire_s, count(*) AS readings
FROM sensor_readings GROUP BY id, arrival_s + 1
HAVING arrival_s + 1 <= (SELECT max(arrival_s) FROM sensor_readings)
