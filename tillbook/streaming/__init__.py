"""Structured Streaming jobs that incrementally update tables as new export files arrive."""
