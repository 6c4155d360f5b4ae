"""Star schema definition, initial load from purchase records, and incremental updates."""
