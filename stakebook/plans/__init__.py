"""Jobs that write to the warehouse: loading, publishing, data quality checks, full builds and incremental updates."""
