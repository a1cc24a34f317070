"""E-commerce analytics on Spark: customer segmentation, reports and streaming from raw exports."""

__version__ = "0.1.0"
