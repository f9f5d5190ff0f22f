"""Predefined jobs that apply the generic operators and statistics to the tables in a data directory."""
