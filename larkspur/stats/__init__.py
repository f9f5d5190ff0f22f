"""Descriptive statistics and hypothesis tests. Functions return chart data rather than rendering plots."""
