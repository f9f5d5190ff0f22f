"""Spatial partitioning of vectors into roughly equal-sized cells, co-locating similar rows in tasks of bounded size."""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from larkspur.functions.hashing import random_uniform
from larkspur.functions.quoting import sql_literals
from larkspur.learning.kd_tree import KdTree
from larkspur.operators.aggregation import aggregate
from larkspur.operators.ranking import first_per_group
from larkspur.operators.sets import union_tagged
from larkspur.plans.bounded import collect_bounded, collect_aggregates
from larkspur.plans.layout import cpu_bound_partition_count, core_count
from larkspur.plans.lookup import join_lookup
from larkspur.plans.matrices import map_batches, to_numpy
from larkspur.plans.workspace import materialize

# Splits are fitted on a sample of about this many rows per cell, subject to a cap on the total number of values.
_SAMPLE_ROWS_PER_CELL = 48
_MAX_SAMPLE_VALUES = 16_000_000


def limit_duplicate_vectors(points: DataFrame, max_copies: int) -> DataFrame:
    """Keep the first `max_copies` rows by `point` per space and vector, since no split can separate duplicates."""
    # Sort by the hash first to avoid comparing full vectors.
    hashed_df = points.withColumn("_hash", xxhash64("space", "vector"))
    return materialize(
        first_per_group(
            hashed_df, ["_hash", "space", "vector"], ["point"], max_copies
        ).drop("_hash")
    )


def fit_kd_tree(
    df: DataFrame,
    id_column: str,
    capacity_fn: Callable[[int], float],
    n_spaces: int = 1,
) -> KdTree:
    """Fit k-d tree splits on `vector` per `space`. `capacity_fn` maps a space's row count to a target max cell size.

    Sampling is only used to choose the splits. Every row is assigned to a cell afterwards.
    """
    space_stats = collect_bounded(
        df.groupBy("space").agg(F.count("*"), F.max(F.size("vector"))),
        n_spaces,
        "spaces",
    )
    counts = np.ones(n_spaces)
    n_dims = max((size for _, _, size in space_stats), default=1)
    for space, count, _ in space_stats:
        counts[space] = count
    capacities = np.array([capacity_fn(count) for count in counts])
    fractions = np.minimum(1.0, _SAMPLE_ROWS_PER_CELL / capacities) * (
        counts > capacities
    )
    if not fractions.any():
        return KdTree.grow(np.zeros((0, n_dims)), capacities)
    fractions *= min(1.0, _MAX_SAMPLE_VALUES / (fractions @ counts * n_dims))
    random_draws = df.select(
        "space", "vector", random_uniform(0, id_column).alias("draw")
    )
    sample = (
        random_draws.where(f"draw < array({sql_literals(fractions)})[space]")
        .toArrow()
        .sort_by("draw")
    )
    return KdTree.grow(
        to_numpy(sample["vector"]),
        np.maximum(capacities * fractions, 1),
        to_numpy(sample["space"]),
    )


def assign_cells(df: DataFrame, tree: KdTree, as_queries: bool = False) -> DataFrame:
    """Add each row's k-d tree `cell`, materializing the result if the tree has splits."""
    if not tree.has_cuts:
        return df.withColumn("cell", col("space"))
    cell = map_batches(
        lambda *batch: tree.locate(*batch, as_queries), "vector", "space", returns="int"
    )
    return materialize(df.withColumn("cell", cell))


def cogroup_by_cell(
    queries: DataFrame,
    points: DataFrame,
    compare_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    rows_per_task: int,
    max_queries: int | None = None,
) -> DataFrame:
    """Apply `compare_fn(queries, points)` so that each query-point pair within a `cell` appears in exactly one call.

    Skewed cells are tiled: queries are hash-partitioned into slices by `query`, and points into shards by `point`.
    This limits each call to approximately `rows_per_task` rows from either side and approximately `max_queries`
    queries.
    """
    tagged_df = union_tagged(
        {True: queries.select("cell"), False: points.select("cell")}, "visiting"
    )
    count_exprs = {
        "n_visits": "count_if(visiting)",
        "n_residents": "count_if(NOT visiting)",
    }
    cell_counts = materialize(
        aggregate(tagged_df, ["cell"], count_exprs).where(
            "n_visits > 0 AND n_residents > 0"
        )
    )
    n_cells, n_queries = collect_aggregates(
        cell_counts, ["count(*)", "nvl(sum(n_visits), 1)"]
    )
    # Slice cost varies between cells, so use more slices than cores to balance the load.
    n_slices = core_count(queries) * (2 if n_cells > 1 else 1)
    max_queries = min(max_queries or rows_per_task, rows_per_task)
    rows_per_slice = min(max_queries, math.ceil(n_queries / n_slices))
    tile_exprs = (
        f"int(ceil(n_visits / {rows_per_slice})) AS n_slice",
        f"int(ceil(n_residents / {rows_per_task})) AS n_shard",
    )
    tile_counts = materialize(cell_counts.selectExpr("cell", *tile_exprs))
    n_partitions = (
        n_slices
        if rows_per_slice < max_queries
        else 4 * cpu_bound_partition_count(queries)
    )

    def group_by_tile(
        df: DataFrame, id_column: str, salt_column: str, replica_column: str
    ) -> GroupedData:
        salt_exprs = (
            f"pmod(hash({id_column}), n_{salt_column}) AS {salt_column}",
            f"explode(sequence(0, n_{replica_column} - 1)) AS {replica_column}",
        )
        salted_df = join_lookup(df, tile_counts, ["cell"], "inner").selectExpr(
            "*", *salt_exprs
        )
        task_expr = (
            f"int(pmod(bigint(hash(cell, shard)) + slice, {n_partitions})) AS task"
        )
        tiles = salted_df.selectExpr(*df.columns, "shard", "slice", task_expr)
        # Both sides may derive from the same DataFrame; `cogroup` needs distinct column references.
        return (
            tiles.toDF(*tiles.columns)
            .repartitionById(n_partitions, "task")
            .groupBy("task", "cell", "shard", "slice")
        )

    cogrouped = group_by_tile(queries, "query", "slice", "shard").cogroup(
        group_by_tile(points, "point", "shard", "slice")
    )
    return cogrouped.applyInArrow(compare_fn, schema)
