SELECT *, place <= 10 AS is_top FROM {split_counts}
