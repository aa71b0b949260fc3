"""Readers and writers for Parquet tables, raw CSV exports, tuple text files and keyed tables."""
