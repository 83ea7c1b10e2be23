"""Operators that take and return DataFrames: profiling, features, folds, metrics, clustering."""
