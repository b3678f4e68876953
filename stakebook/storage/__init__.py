"""Output storage: Parquet tables with atomic commits, and their catalog names."""
