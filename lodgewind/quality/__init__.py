"""Data quality and load checks: key integrity, validation rules, coverage and profiling."""
