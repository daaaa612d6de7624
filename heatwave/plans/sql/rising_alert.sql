-- NaN test as text: DuckDB's isnan reads false under an IS NOT NULL filter.
-- Runs between drops; the first rise of a run alerts 10 s later unless the
-- next run (a drop) starts earlier or the alert is due after the input ends.
WITH r AS (SELECT * FROM sensor_readings WHERE temperature IS NOT NULL),
p AS (SELECT *, coalesce(lag(temperature) OVER (PARTITION BY id ORDER BY seq),
                         CAST('4.9e-324' AS DOUBLE)) AS prev FROM r),
q AS (SELECT *,
        CASE WHEN (CAST(temperature AS VARCHAR) LIKE '%nan') OR (CAST(prev AS VARCHAR) LIKE '%nan') THEN false ELSE temperature < prev END AS is_drop,
        CASE WHEN (CAST(temperature AS VARCHAR) LIKE '%nan') OR (CAST(prev AS VARCHAR) LIKE '%nan') THEN false ELSE temperature > prev END AS is_rise FROM p),
g AS (SELECT *, sum(CASE WHEN is_drop THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY seq) AS run FROM q),
a AS (SELECT id, run, min(arrival_s) AS start_s,
             min(CASE WHEN is_rise THEN arrival_s END) + 10 AS fire_s
      FROM g GROUP BY id, run),
b AS (SELECT *, lead(start_s) OVER (PARTITION BY id ORDER BY run) AS drop_s FROM a)
SELECT id, fire_s FROM b
WHERE fire_s IS NOT NULL
  AND fire_s <= (SELECT max(arrival_s) FROM sensor_readings)
  AND (drop_s IS NULL OR fire_s <= drop_s)
