"""Readers and writers: Parquet tables, CSV exports, raw text lines, day partitions."""
