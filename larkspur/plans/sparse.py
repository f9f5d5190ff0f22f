"""Distributed multiplication of a sparse matrix by a tall-and-skinny dense matrix, both stored as DataFrames."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, sequence, transform

from larkspur.functions.hashing import random_int, random_uniform
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.layout import cpu_bound_partition_count, core_count
from larkspur.plans.matrices import (
    map_batches,
    iter_batch_slices,
    sum_over_batches,
    to_arrow,
    to_numpy,
)
from larkspur.plans.workspace import materialize

# Approximate per-tile limits on the number of sparse entries and of dense vector elements (input or output).
_TILE_ENTRIES = 2_000_000
_TILE_VALUES = 8_000_000


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix partitioned into a square grid of tiles.

    Each vector is shuffled once per tile that needs it, rather than once per entry.
    """

    entries: DataFrame
    routes: DataFrame
    n_tiles: int

    @classmethod
    def of(cls, entries_df: DataFrame, vector_size: int) -> Self:
        """Build a matrix from (row key, column key, weight) entries, tiled for vectors of length `vector_size`."""
        entries_df = materialize(entries_df.toDF("key", "column", "weight"))
        count_exprs = [
            "count(*)",
            "greatest(approx_count_distinct(key), approx_count_distinct(column))",
        ]
        n_entries, n_keys = collect_aggregates(entries_df, count_exprs)
        parallelism = min(
            core_count(entries_df), 1 + n_entries * vector_size // _TILE_VALUES
        )
        grid_size = math.ceil(
            max(
                math.sqrt(max(parallelism, n_entries / _TILE_ENTRIES)),
                n_keys * vector_size / _TILE_VALUES,
            )
        )
        tile_id = random_int(grid_size, 0, "key") * grid_size + random_int(
            grid_size, 1, "column"
        )
        tiled_df = entries_df.withColumn("tile", tile_id)
        return cls(
            tiled_df,
            materialize(
                tiled_df.selectExpr("column AS key", "tile AS destination").distinct()
            ),
            grid_size**2,
        )

    def times(self, vectors_df: DataFrame) -> DataFrame:
        """Multiply by a dense matrix with one `vector` per column `key`, returning one `vector` per row `key`."""

        def multiply_tile(entries: pa.Table, vectors: pa.Table) -> pa.Table:
            vector_indices = to_numpy(
                pc.index_in(entries["column"], vectors["key"].combine_chunks())
            )
            return _weighted_sum_by_key(
                entries["key"],
                to_numpy(vectors["vector"]),
                vector_indices,
                to_numpy(entries["weight"]),
            )

        def sum_partials(partials: pa.Table) -> pa.Table:
            return _weighted_sum_by_key(
                partials["key"],
                to_numpy(partials["vector"]),
                np.arange(len(partials)),
                np.ones(len(partials)),
            )

        schema = f"key {self.entries.schema['key'].dataType.simpleString()}, vector array<double>"
        n_partitions = min(self.n_tiles, cpu_bound_partition_count(vectors_df))

        def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
            return df.repartition(n_partitions, key).groupBy(key)

        cogrouped = repartition_and_group(self.entries, "tile").cogroup(
            repartition_and_group(vectors_df.join(self.routes, "key"), "destination")
        )
        partials_df = cogrouped.applyInArrow(multiply_tile, schema).withColumn(
            "block", random_int(self.n_tiles, 2, "key")
        )
        return repartition_and_group(partials_df, "block").applyInArrow(
            sum_partials, schema
        )


def leading_eigenvectors(
    matmul: Callable[[DataFrame], DataFrame],
    keys_df: DataFrame,
    n_components: int,
    n_iterations: int,
    seed: int = 0,
) -> tuple[DataFrame, np.ndarray]:
    """Return a symmetric matrix's leading eigenvectors, as (`key`, `vector`) rows, and its eigenvalue magnitudes.

    `matmul` multiplies the matrix by a DataFrame in that format. Uses randomized subspace iteration (Halko,
    Martinsson and Tropp, 2011), so only `n_components` x `n_components` matrices are collected to the driver.
    Components beyond the rank of the matrix are zero.
    """
    initial_vector = transform(
        sequence(lit(1), lit(n_components)),
        lambda i: random_uniform(seed, "key", i) - 0.5,
    )
    basis_df = keys_df.select("key", initial_vector.alias("vector"))
    singular_values = np.zeros(n_components)
    for _ in range(n_iterations):
        product_df = materialize(matmul(basis_df))
        (gram,) = sum_over_batches(
            product_df, ["vector"], lambda batch: [batch.T @ batch]
        ) or [np.zeros((n_components, n_components))]
        gram_eigvecs, gram_eigvals, _ = np.linalg.svd(gram, hermitian=True)
        singular_values = np.sqrt(
            gram_eigvals * (gram_eigvals > 1e-12 * gram_eigvals[0])
        )
        signs = np.sign(
            gram_eigvecs[np.abs(gram_eigvecs).argmax(axis=0), np.arange(n_components)]
        )
        whitening = (
            gram_eigvecs
            * signs
            / np.where(singular_values > 0, singular_values, np.inf)
        )
        basis_df = product_df.withColumn(
            "vector",
            map_batches(lambda batch, whitening=whitening: batch @ whitening, "vector"),
        )
    return basis_df, singular_values


def _weighted_sum_by_key(
    keys: pa.ChunkedArray,
    vectors: np.ndarray,
    vector_indices: np.ndarray,
    weights: np.ndarray,
) -> pa.Table:
    """Sum `weights[i] * vectors[vector_indices[i]]`, grouped by `keys[i]`."""
    encoded_keys = keys.combine_chunks().dictionary_encode()
    group_ids = encoded_keys.indices.to_numpy()
    sums = np.zeros((len(encoded_keys.dictionary), vectors.shape[1]))
    sort_order = np.argsort(group_ids, kind="stable")
    for batch_slice in iter_batch_slices(
        len(sort_order), vectors.shape[1], budget=100_000
    ):
        indices = sort_order[batch_slice]
        group_starts = np.flatnonzero(np.diff(group_ids[indices], prepend=-1))
        sums[group_ids[indices[group_starts]]] += np.add.reduceat(
            vectors[vector_indices[indices]] * weights[indices, None], group_starts
        )
    return pa.table({"key": encoded_keys.dictionary, "vector": to_arrow(sums)})
