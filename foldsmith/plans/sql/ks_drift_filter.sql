SELECT *, coalesce(p_value < 0.1, false) AS discard FROM {ks_tests}
