WITH r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL),
t AS (SELECT id, list(temperature ORDER BY seq) AS last_temps FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM r) WHERE rn <= 10 GROUP BY id)
SELECT a.id, a.readings, t.last_temps, a.max_temperature
FROM (SELECT id, count(*) AS readings, max(temperature) AS max_temperature FROM r GROUP BY id) a JOIN t USING (id)
