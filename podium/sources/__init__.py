"""Data sources and sinks: Parquet, CSV, JSON Lines, databases and stored tables."""
