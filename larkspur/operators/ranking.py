"""Sorting, pagination, slicing and top-N selection over a DataFrame or per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)

from larkspur.functions.arithmetic import as_column
from larkspur.functions.quoting import named, quote
from larkspur.plans.groups import GroupsBySize
from larkspur.plans.ordering import Order, number_rows
from larkspur.settings import GROUP_ROWS


def nulls_last(directions: Mapping[str, str]) -> list[Column]:
    """Build nulls-last sort expressions from a mapping of column name to 'asc' or 'desc'."""
    sort_funcs = {"asc": asc_nulls_last, "desc": desc_nulls_last}
    return [
        sort_funcs[direction](named(name)) for name, direction in directions.items()
    ]


def sort_rows(df: DataFrame, order: Order) -> DataFrame:
    """Add the 1-based sort position as `place`. Unlike physical row order, the column survives a shuffle."""
    return number_rows(df, [], order).drop("place_total")


def paginate(df: DataFrame, order: Order, page_size: int) -> DataFrame:
    """Add the row number `place` and the page number `page`, both 1-based."""
    return sort_rows(df, order).withColumn(
        "page", expr(f"(place - 1) div {page_size} + 1")
    )


def slice_rows(
    df: DataFrame, order: Order, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Return rows `[start:stop]` in sort order, with their `place`. Negative indices count from the end."""
    if start >= 0 and stop is not None and 0 <= stop <= GROUP_ROWS.of(df):
        return (
            top_k(df, order, stop)
            .where(f"place > {start}")
            .withColumn("place", col("place").cast("bigint"))
        )

    def resolve_index(index: int) -> Column:
        return lit(index) if index >= 0 else col("place_total") + index

    in_range = col("place") > resolve_index(start)
    if stop is not None:
        in_range &= col("place") <= resolve_index(stop)
    if -GROUP_ROWS.of(df) <= start < 0 and all(
        isinstance(column, str) for column in order
    ):
        # Fetch a short tail with a top-k on the reversed order to avoid a full sort.
        row_count = lit(df.count()).cast("bigint")
        tail_df = top_k(df, [as_column(column).desc() for column in order], -start)
        numbered_df = tail_df.withColumns(
            {"place": row_count + 1 - col("place"), "place_total": row_count}
        )
    else:
        numbered_df = number_rows(df, [], order)
    return numbered_df.where(in_range).drop("place_total")


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first k rows with their `place`. Each task keeps only k rows, which avoids a full sort."""
    order = [as_column(column) for column in order]
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("place", row_number().over(Window.orderBy(*order)))
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, n: int = 1
) -> DataFrame:
    """Return the first n rows of each group."""
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Spark limits each group to n rows per task before the shuffle, so skewed groups are safe here.
        window = Window.partitionBy(*map(quote, keys)).orderBy(*map(as_column, order))
        numbered_df = df.withColumn("_place", row_number().over(window))
    else:
        numbered_df = (
            GroupsBySize.split(df, keys)
            .with_running_totals(order, {"_place": lit(1)})
            .rows()
        )
    return numbered_df.where(col("_place") <= n).drop("_place", "_place_total")


def latest_per_group(
    df: DataFrame, keys: Sequence[str], time_columns: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the latest n rows of each group. Additional `time_columns` break ties, and nulls sort last."""
    return first_per_group(df, keys, nulls_last(dict.fromkeys(time_columns, "desc")), n)
