"""Data sources and sinks: HTTP requests, downloads, CSV files and Parquet tables."""
