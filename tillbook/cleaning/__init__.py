"""Cleaning rules for the raw exports, with counts of the rows affected by each rule."""
