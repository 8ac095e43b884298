"""Batch jobs and reports. Each module ends with DuckDB reference queries that define its expected results."""
