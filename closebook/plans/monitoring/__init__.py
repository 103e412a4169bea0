"""Data monitoring: forecasts, drift detection and source data quality."""
