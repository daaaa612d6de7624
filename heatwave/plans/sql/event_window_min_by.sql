SELECT id, window_end_s, seq, epoch_s, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, window_end_s ORDER BY temperature, seq) AS rn
  FROM c WHERE kind = 'on_time') WHERE rn = 1
