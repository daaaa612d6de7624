-- Shared head: readings with a temperature, their window end, watermark and kind.
WITH w AS (SELECT seq, id, epoch_s, temperature, epoch_s - epoch_s % 5 + 5 AS window_end_s,
  max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm_s
  FROM sensor_readings WHERE temperature IS NOT NULL),
c AS (SELECT *, CASE WHEN wm_s IS NULL OR wm_s < window_end_s THEN 'on_time'
                     WHEN wm_s < window_end_s + 60 THEN 'late' ELSE 'too_late' END AS kind FROM w)
