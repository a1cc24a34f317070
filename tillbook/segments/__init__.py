"""Customer scoring: recency, frequency and monetary value (RFM), and lifetime value."""
