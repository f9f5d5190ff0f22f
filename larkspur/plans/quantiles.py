"""Exact order statistics that scale to arbitrarily large groups.

Spark's built-in `percentile`, `median` and `mode` hold all distinct values of a group in one task's memory. This
module counts the values first, then computes cumulative frequencies across range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from larkspur.functions.quoting import sql_array, sql_literals, named, quote
from larkspur.plans.ordering import running_totals


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot `columns` to long format, returning `id_columns`, `column_name` and `value`.

    This lets a single narrow aggregation handle any number of columns. Unlike with `unpivot`, the query plan stays
    small even for thousands of columns.
    """
    quoted_ids = [quote(name) for name in id_columns]
    exploded_df = df.selectExpr(
        *quoted_ids,
        f"posexplode({sql_array(columns, value_type)}) AS (_position, value)",
    )
    return exploded_df.selectExpr(
        *quoted_ids,
        f"string(array({sql_literals(columns)})[_position]) AS column_name",
        "value",
    )


def value_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Return `frequency`, cumulative count `upto` and group total `upto_total` per group and non-null value."""
    grouped = df.where(named(value_column).isNotNull()).groupBy(
        *map(quote, keys), named(value_column).alias("value")
    )
    return running_totals(
        grouped.agg(count("*").alias("frequency")),
        keys,
        ["value"],
        {"upto": col("frequency")},
    )


def quantile(q: float) -> Column:
    """Build a quantile aggregate over a `value_distribution`, interpolating linearly at position q * (n - 1)."""
    position = f"{q}D * (upto_total - 1)"
    lower = f"min(value) FILTER (WHERE upto > floor({position}))"
    upper = f"min(value) FILTER (WHERE upto > ceil({position}))"
    return expr(f"{lower} + max({position} - floor({position})) * ({upper} - {lower})")


def order_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Compute `n_distinct`, `q1`, `median`, `q3` and `modal_value` for each group with a non-null value.

    Ties for the mode resolve to the smallest value.
    """
    return (
        value_distribution(df, keys, value_column)
        .groupBy(*map(quote, keys))
        .agg(
            count("*").alias("n_distinct"),
            quantile(0.25).alias("q1"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("q3"),
            expr("min(struct(-frequency, value)).value AS modal_value"),
        )
    )
