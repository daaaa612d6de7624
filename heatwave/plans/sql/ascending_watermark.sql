SELECT seq, event_ms, m * 1000 - 1 AS watermark_ms, coalesce(event_ms < m * 1000, false) AS out_of_order FROM (
  SELECT seq, epoch_s * 1000 AS event_ms,
         max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM sensor_readings)
