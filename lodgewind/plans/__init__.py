"""Multi-step jobs that persist their results: ingestion, loads, merges and dashboard refresh."""
