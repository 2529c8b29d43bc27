"""Readers and writers for JSON files, Parquet datasets, stored tables, databases and streams."""
