"""Short-term rental listings and daily weather: ingest, warehouse and analysis on Spark."""

__version__ = "0.1.0"
