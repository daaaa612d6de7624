SELECT seq, id, epoch_s, temperature, window_end_s FROM c WHERE kind = 'too_late'
