"""Value counts, pivoting and unpivoting."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc, lit

from larkspur.functions.quoting import literal, named, quote
from larkspur.operators.aggregation import aggregate
from larkspur.operators.columns import clean_names
from larkspur.operators.filters import drop_nulls
from larkspur.operators.rowwise import derive
from larkspur.plans.bounded import collect_bounded
from larkspur.plans.ordering import running_totals
from larkspur.plans.quantiles import melt
from larkspur.settings import CATEGORIES


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct non-null values as `column_name` and a string `value`."""
    return unpivot(df, [], columns, "string").distinct()


def value_counts(
    df: DataFrame, columns: Sequence[str], rarest_first: bool = False
) -> DataFrame:
    """Return the count `n`, percentage `share_pct` and frequency rank `place` per column and non-null `category`."""
    return _with_shares(_category_counts(df, columns, [], {}), rarest_first)


def class_balance(
    df: DataFrame, columns: Sequence[str], label: str, classes: Mapping[str, object]
) -> DataFrame:
    """Extend `value_counts` with each label class's count `n_CLASS` and percentage `CLASS_pct` among `classes`."""
    class_counts = {
        f"n_{name}": f"count_if({quote(label)} = {literal(value)})"
        for name, value in classes.items()
    }
    counts_df = _with_shares(
        _category_counts(df, columns, [label], class_counts), rarest_first=False
    )
    total = " + ".join(map(quote, class_counts))
    return derive(
        counts_df,
        {
            f"{name}_pct": f"try_divide(100D * {quote(f'n_{name}')}, {total})"
            for name in classes
        },
    )


def pivot_table(
    df: DataFrame,
    index: Sequence[str],
    column: str,
    aggregates: Mapping[str, Column],
    values: Sequence[object] | None = None,
) -> DataFrame:
    """Pivot on `column`, giving one row per index and an `AGGREGATE_VALUE` column per aggregate and value.

    Empty cells are null. If `values` is omitted, it is inferred from the data, subject to the `CATEGORIES` limit.
    """
    df = drop_nulls(df, [*index, column])
    if values is None:
        value_rows = collect_bounded(
            df.select(named(column)).distinct(),
            CATEGORIES.of(df),
            f"values of {column}",
        )
        values = sorted(value for (value,) in value_rows)
    grouped = df.where(named(column).isin(list(values))).groupBy(*map(quote, index))
    pivoted_df = grouped.pivot(quote(column), list(values)).agg(*aggregates.values())
    names = clean_names(
        (f"{name}_{value}" for value in values for name in aggregates), taken=index
    )
    ordered_names = [
        name
        for start in range(len(aggregates))
        for name in names[start :: len(aggregates)]
    ]
    return pivoted_df.toDF(*index, *names).select(*map(quote, index), *ordered_names)


def crosstab_margins(df: DataFrame, col1: str, col2: str) -> DataFrame:
    """Return the count `n` of each value pair, plus marginal totals in which null means all values."""
    return (
        drop_nulls(df, [col1, col2])
        .cube(quote(col1), quote(col2))
        .agg(count("*").alias("n"))
    )


def unpivot(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    value_type: str = "double",
) -> DataFrame:
    """Unpivot `columns` to long format (the ID columns, `column_name` and `value`), dropping null values."""
    return melt(df, ids, columns, value_type).where("value IS NOT NULL")


def _category_counts(
    df: DataFrame, columns: Sequence[str], ids: list[str], extra_aggs: dict[str, str]
) -> DataFrame:
    long_df = unpivot(df, ids, columns, "string").withColumnRenamed("value", "category")
    return aggregate(
        long_df, ["column_name", "category"], {"n": "count(*)", **extra_aggs}
    )


def _with_shares(counts_df: DataFrame, rarest_first: bool) -> DataFrame:
    order = [asc("n") if rarest_first else desc("n"), "category"]
    ranked_df = running_totals(
        counts_df, ["column_name"], order, {"place": lit(1), "filled": col("n")}
    )
    return ranked_df.selectExpr(
        *map(quote, counts_df.columns), "100D * n / filled_total AS share_pct", "place"
    )
