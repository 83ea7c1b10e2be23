SELECT DISTINCT model_name, feature, place, mean_splits FROM {split_counts} WHERE place <= 10
