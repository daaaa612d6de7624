-- NaN test as text: DuckDB's isnan reads false under an IS NOT NULL filter.
-- The held reading is the first one to reach the running maximum.
WITH r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL),
m AS (SELECT seq, id, max(temperature) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS mt FROM r),
f AS (SELECT id, temperature, min(seq) AS first_seq FROM r GROUP BY id, temperature)
SELECT m.seq, m.id, f.first_seq AS max_seq, r2.epoch_s AS max_epoch_s, m.mt AS max_temperature
FROM m JOIN f ON m.id = f.id AND (m.mt = f.temperature OR ((CAST(m.mt AS VARCHAR) LIKE '%nan') AND (CAST(f.temperature AS VARCHAR) LIKE '%nan')))
JOIN r r2 ON r2.seq = f.first_seq
