"""Data sources and sinks: Parquet tables, CSV files and transactional result tables."""
