"""Cleaning and vectorization of short messages, and comparison of the resulting representations."""
