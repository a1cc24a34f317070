"""Lineage of the shop's tables, derived from raw exports or from a warehouse."""
