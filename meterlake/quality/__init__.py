"""Data quality checks for the raw inputs and the lakehouse layers."""
