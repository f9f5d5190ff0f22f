"""Exact row numbers and cumulative sums that scale to arbitrarily large groups.

A window partitioned by group key sends each group to a single task. To avoid that, rows are range-partitioned,
windows are evaluated per partition, and the results are offset by the totals of the preceding partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    spark_partition_id,
)

from larkspur.functions.arithmetic import as_column
from larkspur.functions.hashing import seeded_hash
from larkspur.functions.quoting import quote
from larkspur.plans.layout import partition_count
from larkspur.plans.lookup import join_null_safe
from larkspur.plans.workspace import materialize

Order = Sequence[Column | str]


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add an inclusive cumulative sum `{name}` and a group total `{name}_total` for each entry in `amounts`.

    Amounts must be non-null. Avoid large ties in `order_by`, since tied rows end up in the same partition.
    """
    order_by = [as_column(column) for column in order_by]
    range_partitioned_df = df.repartitionByRange(*map(quote, keys), *order_by)
    # Spark resamples range boundaries for every query, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        range_partitioned_df.withColumn("_block", spark_partition_id())
    )
    n_partitions = partition_count(partitioned_df)
    partition_keys = [*keys, "_block"]
    partial_df = window_totals(
        partitioned_df.repartitionById(n_partitions, "_block"),
        partition_keys,
        order_by,
        amounts,
    )
    if n_partitions == 1:
        return partial_df.drop("_block")

    adjusted_columns = {}
    for name in amounts:
        adjusted_columns[name] = col(name) + coalesce(f"_before_{name}", lit(0))
        adjusted_columns[f"{name}_total"] = coalesce(f"_all_{name}", f"{name}_total")
    joined_df = join_null_safe(
        partial_df,
        broadcast(_block_offsets(partitioned_df, keys, amounts)),
        partition_keys,
        "left",
    )
    return joined_df.withColumns(adjusted_columns).select(
        *(quote(name) for name in partial_df.columns if name != "_block")
    )


def window_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the same columns as `running_totals` using a regular window. Use only for groups known to be small."""
    window = Window.partitionBy(*map(quote, keys)).orderBy(*map(as_column, order_by))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {}
    for name, amount in amounts.items():
        columns[name] = F.sum(amount).over(cumulative_window)
        columns[f"{name}_total"] = F.sum(amount).over(group_window)
    return df.withColumns(columns)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Order, name: str = "place"
) -> DataFrame:
    """Add the 1-based row number within each group as `name`, and the group size as `{name}_total`."""
    return running_totals(df, keys, order_by, {name: lit(1)})


def shuffled_order(seed: int, id_columns: Sequence[str]) -> list[Column]:
    """Return sort keys for a pseudorandom order that depends only on the seed and the ID columns."""
    return [seeded_hash(seed, *id_columns), *map(as_column, id_columns)]


def _block_offsets(
    partitioned_df: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Compute per-partition offsets and group totals for groups that span multiple partitions.

    Only a partition's first and last groups can cross its boundaries, so there are at most two rows per partition.
    """
    subtotals_df = partitioned_df.groupBy(*map(quote, keys), "_block").agg(
        *(F.sum(amount).alias(f"_sum_{name}") for name, amount in amounts.items())
    )
    window = Window.partitionBy(*map(quote, keys)).orderBy("_block")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = subtotals_df.select(
        *map(quote, keys),
        "_block",
        count("*").over(group_window).alias("_pieces"),
        *(
            F.sum(f"_sum_{name}").over(preceding_window).alias(f"_before_{name}")
            for name in amounts
        ),
        *(
            F.sum(f"_sum_{name}").over(group_window).alias(f"_all_{name}")
            for name in amounts
        ),
    )
    return offsets_df.where("_pieces > 1")
