"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise, null text
is treated as empty, rows with a null or duplicate `doc_id` are processed normally, other columns
are ignored regardless of their names, and empty input produces empty output.
"""
