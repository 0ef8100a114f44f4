"""Scans and sinks: text logs, zip archives, Parquet and other Spark formats."""
