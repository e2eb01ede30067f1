"""Read-only data quality checks and profiling for the source and the warehouse."""
