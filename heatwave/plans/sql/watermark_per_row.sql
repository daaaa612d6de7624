SELECT seq, epoch_s * 1000 AS event_ms,
       max(epoch_s) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) * 1000 - 2000 AS watermark_ms
FROM sensor_readings
