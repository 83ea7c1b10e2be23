SELECT * FROM {coarse_features}
