"""Partition sizing and repartitioning strategies."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from larkspur.functions.quoting import quote
from larkspur.settings import GROUP_ROWS

# Values per partition for iterative training. Task overhead dominates below the minimum, memory use above the maximum.
_MIN_VALUES_PER_PARTITION = 500_000
_MAX_VALUES_PER_PARTITION = 16_000_000

# Each iteration incurs per-task overhead, so once all cores are busy, grow partitions to this size before adding more.
_MAX_VALUES_PER_PARTITION_WHEN_BUSY = 64_000_000


def partition_count(df: DataFrame) -> int:
    """Count the partitions of a scan or materialized result up to the last non-empty one, reading only that one."""
    tail_rows = df.select(spark_partition_id()).tail(1)
    return tail_rows[0][0] + 1 if tail_rows else 1


def core_count(df: DataFrame) -> int:
    """Return the number of tasks the session can run in parallel."""
    return df.sparkSession.sparkContext.defaultParallelism


def cpu_bound_partition_count(df: DataFrame) -> int:
    """Return the partition count for a CPU-bound stage, which AQE would otherwise coalesce by data size."""
    return max(
        core_count(df), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan with a high per-row cost across all cores, unless it already has enough partitions."""
    n_cores = core_count(df)
    return df if 2 * partition_count(df) > n_cores else df.repartition(n_cores, *keys)


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], n_values: int, n_fits: int = 1
) -> DataFrame:
    """Repartition and sort by `keys`, sizing partitions for about `n_values` values and `n_fits` concurrent fits.

    MLlib generates random numbers per partition, so a seeded fit is only reproducible with a deterministic layout.
    """
    n_cores = core_count(df)
    cores_per_fit = math.ceil(n_cores / n_fits)
    n_partitions = max(
        math.ceil(n_values / _MAX_VALUES_PER_PARTITION),
        min(cores_per_fit, n_values // _MIN_VALUES_PER_PARTITION),
        1,
    )
    if n_fits > 1 and n_partitions > n_cores:
        n_partitions = n_cores * math.ceil(
            n_values / (n_cores * _MAX_VALUES_PER_PARTITION_WHEN_BUSY)
        )
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, numbering the copies from 1 in `copy`.

    Large repeat counts are first split into chunks so that multiple tasks can explode them.
    """
    stride = GROUP_ROWS.of(df)
    count_column = f"bigint({quote(count_column)})"
    chunks_df = df.where(f"{count_column} > 0").withColumn(
        "_from", expr(f"explode(sequence(1L, {count_column}, {stride}L))")
    )
    copy_index = expr(
        f"explode(sequence(_from, least(_from + {stride - 1}, {count_column})))"
    )
    repartitioned_df = chunks_df.repartition(
        cpu_bound_partition_count(df), *map(quote, chunks_df.columns)
    )
    return repartitioned_df.withColumn("copy", copy_index).drop("_from")
