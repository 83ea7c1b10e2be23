"""Boosted-tree models: training, cross-validation, tuning, scoring and explanation."""
