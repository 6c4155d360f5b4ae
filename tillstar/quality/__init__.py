"""Data quality: checks on raw purchases, and table constraints that Parquet cannot enforce."""
