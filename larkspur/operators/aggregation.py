"""Grouped aggregations. All use map-side partial aggregation, so a hot key shuffles only one row per task."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.functions.quoting import literal, quote
from larkspur.operators.encoding import OneHot
from larkspur.operators.filters import drop_nulls
from larkspur.operators.rowwise import derive
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.groups import GroupsBySize

# Nulls are ignored. As in pandas, an all-null sum is 0, `var` and `std` are sample statistics, `count`
# counts non-null values and `size` counts rows.
STATISTICS = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "sum": "coalesce(sum({}), 0)",
    "var": "var_samp({})",
    "std": "stddev_samp({})",
    "count": "count({})",
    "size": "count(*)",
    "distinct": "count(DISTINCT {})",
}


def aggregate(
    df: DataFrame, keys: Iterable[str], exprs: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute aggregates from a mapping of output name to SQL expression."""
    return df.groupBy(*map(quote, keys)).agg(
        *(F.expr(f"{expr} AS {quote(name)}") for name, expr in exprs.items())
    )


def statistic_formulas(
    spec: Mapping[str, Sequence[str]], prefix: str = ""
) -> dict[str, str]:
    """Build SQL expressions named `{prefix}{column}_{statistic}` for the `STATISTICS` that `spec` lists per column."""
    return {
        f"{prefix}{column}_{statistic}": STATISTICS[statistic].format(quote(column))
        for column, statistics in spec.items()
        for statistic in statistics
    }


def group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    spec: Mapping[str, Sequence[str]],
    prefix: str = "",
    keep_null_keys: bool = False,
) -> DataFrame:
    """Compute the statistics in `spec` for each key. See `statistic_formulas` for the output column names."""
    return aggregate(
        df if keep_null_keys else drop_nulls(df, keys),
        keys,
        statistic_formulas(spec, prefix),
    )


def conditional_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    spec: Mapping[str, Sequence[str]],
    subsets: Mapping[str, str],
) -> DataFrame:
    """Compute the same statistics for several subsets, defined by SQL conditions, in one pass without self-joins.

    Output columns are named `{subset}_{column}_{statistic}` and are null for keys with no rows in the subset.
    """
    exprs = {}
    for subset, condition in subsets.items():
        size = f"count_if({condition})"
        for column, statistics in spec.items():
            value = f"IF({condition}, {quote(column)}, NULL)"
            for statistic in statistics:
                agg_expr = (
                    size if statistic == "size" else STATISTICS[statistic].format(value)
                )
                exprs[f"{subset}_{column}_{statistic}"] = (
                    f"IF({size} > 0, {agg_expr}, NULL)"
                )
    return aggregate(drop_nulls(df, keys), keys, exprs)


def first_value(column: str, order: str) -> str:
    """Build a SQL expression for the column's first non-null value by ascending `order`."""
    return f"min_by({quote(column)}, {quote(order)}) FILTER (WHERE {quote(column)} IS NOT NULL)"


def last_value(column: str, order: str) -> str:
    """Build a SQL expression for the column's last non-null value by ascending `order`."""
    return f"max_by({quote(column)}, {quote(order)}) FILTER (WHERE {quote(column)} IS NOT NULL)"


def first_last(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: str
) -> DataFrame:
    """Return the first and last non-null values per key as `{column}_first` and `{column}_last`, without sorting."""
    builders = {"first": first_value, "last": last_value}
    exprs = {
        f"{name}_{suffix}": build_expr(name, order)
        for name in columns
        for suffix, build_expr in builders.items()
    }
    return aggregate(drop_nulls(df, keys), keys, exprs)


def category_shares(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    prefix: str = "",
    encoder: OneHot | None = None,
) -> DataFrame:
    """Compute the fraction of each key's rows in each category of the string columns, including null.

    Pass a fitted `encoder` to skip the scan that collects the categories.
    """
    levels = (encoder or OneHot.fit(df, columns)).levels
    exprs = OneHot({column: levels[column] for column in columns}).share_formulas(
        prefix
    )
    return aggregate(drop_nulls(df, keys), keys, exprs)


def value_shares(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute `category_shares` in long format, with one row per observed key and value. Supports any cardinality."""
    counts = aggregate(drop_nulls(df, keys), [*keys, column], {"share": "count(*)"})
    with_totals = (
        GroupsBySize.split(counts, keys).with_totals({"_all": F.sum("share")}).rows()
    )
    return derive(with_totals, {"share": "share / _all"}).drop("_all")


def group_transform(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates, such as the group total, to every row. Rows with a null in any key get null."""
    keys_not_null = " AND ".join(f"{quote(key)} IS NOT NULL" for key in keys)
    with_totals = GroupsBySize.split(df, keys).with_totals(aggregates).rows()
    return derive(
        with_totals,
        {name: f"IF({keys_not_null}, {quote(name)}, NULL)" for name in aggregates},
    )


def max_normalize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Divide each column by its maximum. The result is null if the maximum is 0."""
    maxima = collect_aggregates(df, [f"double(max({quote(name)}))" for name in columns])
    scaled = {
        name: f"try_divide({quote(name)}, double({literal(maximum)}))"
        for name, maximum in zip(columns, maxima)
    }
    return derive(df, scaled)
