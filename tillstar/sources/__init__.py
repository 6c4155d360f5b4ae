"""Readers and writers for CSV exports, Parquet tables, catalog tables and relational databases."""
