"""Declared feed schemas, typed readers and Parquet sinks."""
