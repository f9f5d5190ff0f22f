"""Shape-based classification of short, equal-length time series, such as motion traces."""
