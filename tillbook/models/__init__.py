"""Customer ML models: k-means clustering and churn prediction."""
