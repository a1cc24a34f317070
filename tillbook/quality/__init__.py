"""Data quality checks and profiling for raw and processed tables."""
