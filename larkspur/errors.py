"""Exceptions that callers may want to handle."""


class NoRowsError(ValueError):
    """Raised when there are no input rows to fit on."""


class TooManyValuesError(ValueError):
    """Raised when a set of values, such as the categories to encode as columns, exceeds its size limit."""
