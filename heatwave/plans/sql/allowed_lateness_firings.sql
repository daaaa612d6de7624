, o AS (SELECT id, window_end_s, 'on_time' AS kind, max(seq) OVER (PARTITION BY id, window_end_s) AS trigger_seq,
               seq, epoch_s, temperature,
               row_number() OVER (PARTITION BY id, window_end_s ORDER BY temperature, seq) AS rn
        FROM c WHERE kind = 'on_time'),
l AS (SELECT t.id, t.window_end_s, 'late' AS kind, t.seq AS trigger_seq, x.seq, x.epoch_s, x.temperature,
             row_number() OVER (PARTITION BY t.seq ORDER BY x.temperature, x.seq) AS rn
      FROM c t JOIN c x ON x.id = t.id AND x.window_end_s = t.window_end_s
                       AND x.kind <> 'too_late' AND x.seq <= t.seq
      WHERE t.kind = 'late')
SELECT id, window_end_s, kind, trigger_seq, seq, epoch_s, temperature FROM o WHERE rn = 1
UNION ALL
SELECT id, window_end_s, kind, trigger_seq, seq, epoch_s, temperature FROM l WHERE rn = 1
