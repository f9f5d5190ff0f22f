"""Numeric conversions, ratios and flags."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lit, rint, sqrt, try_divide, when

from larkspur.functions.quoting import literal, named, quote


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return named(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite; null stays null. Spark orders NaN above infinity."""
    return F.abs(as_column(value)) < float("inf")


def to_number(value: Column | str, data_type: str = "double") -> Column:
    """Cast a string, boolean or number to `data_type`; invalid values, NaN and infinities become null."""
    number = as_column(value).try_cast(data_type)
    return when(is_finite(number), number)


def parse_unsigned_decimal(text: Column | str) -> Column:
    """Parse ASCII digits with an optional fractional part as a double; return null for signs, spaces or units."""
    text = as_column(text)
    return when(text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(as_column(numerator), as_column(denominator))


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the columns named in `weights`."""
    return expr(
        " + ".join(
            f"{quote(name)} * {literal(float(weight))}"
            for name, weight in weights.items()
        )
    )


def safe_sqrt(value: Column | str) -> Column:
    """Return the square root, or null rather than NaN for a negative value."""
    value = as_column(value)
    return sqrt(when(value >= 0, value))


def round_half_even(value: Column | str, decimals: int = 0) -> Column:
    """Round as NumPy does: scale, round half to even, then scale back."""
    scale = 10.0**decimals
    return rint(as_column(value) * scale) / scale


def floor_modulo(value: Column | str, divisor: int | float) -> Column:
    """Return the remainder with the sign of the divisor, matching Python's `%`."""
    return (as_column(value) % divisor + divisor) % divisor


def exact_percentage(count_col: str, total_col: str, decimals: int) -> Column:
    """Return 100 * count / total for two count columns, rounded half to even, or null if the total is 0.

    Rounding uses integer arithmetic because a double cannot represent ties such as 8.05 exactly.
    """
    scaled = f"(bigint({quote(count_col)}) * {100 * 10**decimals})"
    divisor = f"nullif({quote(total_col)}, 0)"
    quotient = f"({scaled} div {divisor})"
    twice_remainder = f"2 * ({scaled} % {divisor})"
    should_round_up = f"{twice_remainder} > {divisor} OR ({twice_remainder} = {divisor} AND {quotient} % 2 = 1)"
    return expr(f"({quotient} + int({should_round_up})) / {10**decimals}")


def flag(condition: Column | str) -> Column:
    """Return 1 if the condition (a Column or SQL expression) is true, and 0 if it is false or null."""
    return when(
        expr(condition) if isinstance(condition, str) else condition, 1
    ).otherwise(0)


def positive_part(value: Column | str) -> Column:
    """Replace negative values and nulls with 0."""
    return greatest(as_column(value), lit(0))


def selected_or_other(
    value: Column | str, categories: Sequence[object], other_label: str = "other"
) -> Column:
    """Return the value as a string if it is in `categories`, otherwise `other_label`."""
    value = as_column(value)
    return when(value.isin(list(categories)), value.cast("string")).otherwise(
        other_label
    )
