"""Data sources and sinks: CSV files, object stores, Parquet folders and databases."""
