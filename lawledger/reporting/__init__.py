"""The star schema, its data quality checks and the dashboard datasets."""
