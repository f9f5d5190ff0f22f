"""Preprocessing, dimensionality reduction and classification of labelled images."""
