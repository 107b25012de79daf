"""Readers: Parquet tables, CSV export files and raw export lines."""
