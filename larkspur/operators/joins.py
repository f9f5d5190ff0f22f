"""Equi-joins."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from larkspur.functions.quoting import named, quote
from larkspur.operators.aggregation import group_aggregate
from larkspur.operators.filters import drop_nulls
from larkspur.plans.lookup import join_lookup


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | None = None,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    match_nulls: bool = False,
    unique_right: bool = False,
) -> DataFrame:
    """Perform an inner, left, right or full join on the given keys (all shared columns by default).

    Shared non-key columns are renamed with `suffixes`. Null keys never match unless `match_nulls` is set. Adaptive
    query execution picks the join strategy from runtime sizes and splits skewed partitions. For inner and left joins
    whose right side has one row per key, `unique_right` also avoids shuffling the left side's hot keys.
    """
    shared_columns = [name for name in left.columns if name in right.columns]
    keys = list(on or shared_columns)
    if not keys:
        raise ValueError("the tables share no column to join on")
    left, right = (
        df.withColumnsRenamed(
            {name: name + suffix for name in shared_columns if name not in keys}
        )
        for df, suffix in zip((left, right), suffixes)
    )
    if unique_right and how in ("inner", "left"):
        joined = join_lookup(
            left, right if match_nulls else drop_nulls(right, keys), keys, how
        )
        return joined.selectExpr(*map(quote, dict.fromkeys([*keys, *joined.columns])))
    if not match_nulls:
        return left.join(right, keys, how)
    aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    condition = reduce(
        and_, (named(key).eqNullSafe(col(alias)) for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), condition, how)
    return joined.withColumns(
        {k: coalesce(named(k), alias) for k, alias in aliases.items()}
    ).drop(*aliases.values())


def outer_join_all(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join all DataFrames on `keys`. Each input should have one row per key."""
    return reduce(lambda left, right: merge(left, right, keys, "full"), dfs)


def lookup_map(
    df: DataFrame, column: str, lookup_df: DataFrame, into: str | None = None
) -> DataFrame:
    """Map `column` through a two-column lookup table of unique key and value. Unmatched keys map to null.

    The result is written to the column `into`, which defaults to overwriting `column`.
    """
    mapping_df = drop_nulls(lookup_df.toDF(column, "_mapped"), [column])
    return (
        join_lookup(df, mapping_df, [column])
        .withColumn(into or column, col("_mapped"))
        .drop("_mapped")
    )


def key_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table with one row per key and add a `found` column that flags matched rows."""
    joined = join_lookup(
        df, drop_nulls(lookup_df, keys).withColumn("found", lit(True)), keys
    )
    return joined.withColumn("found", col("found").isNotNull())


def active_history(df: DataFrame, keys: Sequence[str], is_active: Column) -> DataFrame:
    """Return all rows for keys that have at least one row satisfying `is_active`."""
    return join_lookup(
        df, df.where(is_active).select(*map(quote, keys)).distinct(), keys, "semi"
    )


def aggregate_join(
    parent_df: DataFrame,
    child_df: DataFrame,
    keys: Sequence[str],
    spec: Mapping[str, Sequence[str]],
    prefix: str = "",
) -> DataFrame:
    """Left join the `group_aggregate` of the child rows onto each parent. Parents without children get nulls."""
    return parent_df.join(
        group_aggregate(child_df, keys, spec, prefix), list(keys), "left"
    )
