"""Data sources for the audit: Parquet tables, databases, country shards and CSV files."""
