SELECT model_name, feature, place, mean_splits, stddev_samp(splits) AS std_splits,
       min(splits) AS min_splits, max(splits) AS max_splits
FROM {split_counts}
GROUP BY ALL
