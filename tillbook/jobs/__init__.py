"""Batch jobs that write the warehouse, the dashboard extracts and the SQL tables."""
