"""Data quality checks on the source tables used by the reports."""
