"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from larkspur.functions.quoting import named, quote
from larkspur.plans.bounded import collect_bounded, collect_aggregates
from larkspur.plans.workspace import materialize
from larkspur.settings import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    HEAVY_BYTES,
    HEAVY_KEYS,
    Limit,
)


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other, as in `groupBy`.

    If `keys` is empty, `right_df` is treated as a global aggregate and its single row is added as literal columns.
    """
    if not keys:
        return _join_global_aggregate(left_df, right_df, how)
    key_aliases = {key: f"_other_{i}" for i, key in enumerate(keys)}
    condition = reduce(
        and_, (named(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


class SkewProfile(NamedTuple):
    """Broadcast-hinted hot keys (groups above `GROUP_ROWS`), their count, and the total size of all other groups.

    The list is truncated to the largest `HEAVY_KEYS` + 1, so a count above `HEAVY_KEYS` is only a lower bound.
    """

    heavy: DataFrame
    n_heavy: int
    light_size: int


def profile_key_skew(
    df: DataFrame, keys: Sequence[str], size_expr: str = "count(*)"
) -> SkewProfile:
    """Identify hot keys, using the aggregate `size_expr` to compute each group's size."""
    sizes_df = df.groupBy(*map(quote, keys)).agg(expr(size_expr).alias("_size"))
    is_hot = col("_size") > GROUP_ROWS.of(df)
    # Collapse all small groups into a single row, which sorts first.
    grouped = sizes_df.groupBy(
        is_hot.alias("_heavy"), *(when(is_hot, named(key)).alias(key) for key in keys)
    )
    sorted_df = grouped.agg(F.sum("_size").alias("_size")).orderBy(
        "_heavy", desc("_size")
    )
    profile_df = materialize(sorted_df.limit(HEAVY_KEYS.of(df) + 2))
    groups = profile_df.select("_heavy", "_size").collect()
    small_sizes = [group["_size"] for group in groups if not group["_heavy"]]
    hot_keys_df = profile_df.where("_heavy").select(*map(quote, keys))
    return SkewProfile(
        broadcast(hot_keys_df),
        len(groups) - len(small_sizes),
        small_sizes[0] if small_sizes else 0,
    )


def fits_broadcast(df: DataFrame, limit: Limit = BROADCAST_BYTES) -> bool:
    """Return whether the size of `df` in bytes, estimated from its data, is within `limit`."""
    row_bytes = " + ".join(
        [
            str(16 + 8 * len(df.columns)),
            *filter(None, map(_variable_length_bytes_sql, df.schema)),
        ]
    )
    if df.isLocal():
        # Spark evaluates a projection of a local relation during planning, without launching a job.
        return sum(size for (size,) in df.selectExpr(row_bytes).collect()) <= limit.of(
            df
        )
    return (collect_aggregates(df, [f"sum(bigint({row_bytes}))"])[0] or 0) <= limit.of(
        df
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key. Null keys match each other.

    The lookup is broadcast if it is small enough. Otherwise only its hot-key rows are broadcast, and the
    remaining, unskewed keys use a sort-merge join. If even the hot-key rows are too large to broadcast,
    all keys use the sort-merge join, relying on AQE to split skewed partitions.
    """
    lookup_df = lookup_df if lookup_df.isLocal() else materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), keys, how)
    hot_keys_df, n_hot_keys, _ = profile_key_skew(df, keys)
    merge_lookup_df = lookup_df.hint("merge")
    hot_lookup_df = join_null_safe(lookup_df, hot_keys_df, keys, "semi")
    if not n_hot_keys or not fits_broadcast(hot_lookup_df, HEAVY_BYTES):
        return join_null_safe(df, merge_lookup_df, keys, how)
    unskewed_df = join_null_safe(
        join_null_safe(df, hot_keys_df, keys, "anti"), merge_lookup_df, keys, how
    )
    skewed_df = join_null_safe(
        join_null_safe(df, hot_keys_df, keys, "semi"),
        broadcast(hot_lookup_df),
        keys,
        how,
    )
    return unskewed_df.unionByName(skewed_df)


def _join_global_aggregate(
    df: DataFrame, aggregate_df: DataFrame, how: str
) -> DataFrame:
    rows = collect_bounded(aggregate_df, 1, "rows in a lookup without keys")
    if how in ("inner", "left"):
        values = rows[0] if rows else [None] * len(aggregate_df.columns)
        df = df.withColumns(
            {
                f.name: lit(value).cast(f.dataType)
                for f, value in zip(aggregate_df.schema, values)
            }
        )
    return df.where(lit(how == "left" or bool(rows) != (how == "anti")))


def _variable_length_bytes_sql(field: StructField) -> str | None:
    """Build SQL that estimates the bytes a value uses beyond its fixed-width slot in a row."""
    name = quote(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType | BinaryType):
        return f"coalesce(octet_length({name}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * greatest(size({name}), 0)"
    if isinstance(data_type, ArrayType | MapType | StructType):
        return f"2L * coalesce(octet_length(to_json({name})), 0)"
    return None
