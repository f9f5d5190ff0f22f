"""Model training, tuning, scoring and evaluation; nearest neighbours, clustering and dimensionality reduction."""
