"""Readers and writers for raw exports, CSV files, warehouse tables and the SQL catalog."""
