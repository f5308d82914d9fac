"""Readers and writers: Parquet, CSV, JSON responses, ZIP archives, workbooks and stored tables."""
