"""Readers for the log tables and raw files, and the JSON, CSV and Parquet sinks."""
