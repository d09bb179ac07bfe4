"""Readers and writers: export files, Parquet tables, models, keyed tables and CSV output."""
