"""Data profiling for exports: column statistics, distributions, frequent values and duplicates."""
