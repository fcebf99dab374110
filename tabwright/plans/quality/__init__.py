"""Data quality checks for the training tables."""
