"""Order line, order and customer features derived from the clean tables."""
