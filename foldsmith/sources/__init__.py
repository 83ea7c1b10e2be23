"""I/O for input tables, delivered CSV files, staged tables, saved runs and exports."""
