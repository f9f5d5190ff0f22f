"""Quote identifiers and escape literals for SQL expressions.

Wide projections are built as SQL strings because Spark parses a thousand expressions far faster than Python can
build them with the Column API. Identifiers and values that come from data are always escaped with these helpers.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, without treating dots as nested field access."""
    return col(quote(name))


def literal(value: object) -> str:
    """Format a number, boolean, string or None as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | int):
        return str(value)
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    # Escape dollar signs because Spark applies ${...} variable substitution before parsing SQL.
    return (
        "'"
        + str(value).replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_literals(values: Iterable[object]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def sql_array(columns: Iterable[str], element_type: str = "double") -> str:
    """Build a SQL expression that combines the columns into an array of `element_type`."""
    elements = ", ".join(f"CAST({quote(name)} AS {element_type})" for name in columns)
    return (
        f"array({elements})" if elements else f"CAST(array() AS array<{element_type}>)"
    )
