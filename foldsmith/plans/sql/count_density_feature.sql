SELECT is_train, id_code, counted.feature, c AS value_count, delta AS count_density
FROM {counted_cells} counted
LEFT JOIN {count_profile} profile
       ON profile.feature = counted.feature
      AND profile.bin = CASE WHEN n > 1 AND c IS NOT NULL THEN least(c * n // (hi - lo), n - 1) END
