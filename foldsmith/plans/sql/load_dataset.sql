SELECT * EXCLUDE (written_at) FROM {checked_lines}
