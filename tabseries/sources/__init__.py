"""Readers and writers: Parquet and CSV tables, JSON snapshots and relational databases."""
