"""Data sinks: Parquet and JSON datasets, catalog tables and running summaries."""
