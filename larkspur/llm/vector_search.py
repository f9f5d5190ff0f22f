"""Exact top-k maximum inner product search, using one k-d tree per vector shard.

Each query first searches a single home shard. Its k-th best score there is a lower bound on its final k-th best score
and is used to prune bounding boxes in the remaining shards from the start. Queries are paired with shards in blocks,
so neither side is broadcast and a task holds only one shard and one query block at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    transform,
    when,
)

from larkspur.functions.hashing import random_int
from larkspur.functions.quoting import named
from larkspur.llm.batches import Batches, groups, map_arrow_partitions, iter_run_bounds
from larkspur.llm.documents import as_id
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.layout import cpu_bound_partition_count
from larkspur.plans.workspace import materialize

_LEAF_ROWS = 128
_QUERY_BATCH_SIZE = 2048
_HITS_SCHEMA = "query long, query_id long, vec_id long, score long"
_MAX_SCORE = np.iinfo(np.int64).max
_NO_SCORE = -_MAX_SCORE - 1


def quantize(column: str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any component is null or non-finite."""
    vector = named(column).cast("array<double>")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_values: int = 1 << 20,
) -> DataFrame:
    """Return up to `k` top-scoring vectors per query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs contain integer arrays. Vectors with the same id as the query are excluded, and ties go to the smaller
    id. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, scores are clamped to
    the range of a long, duplicate rows count separately, and extra columns are ignored. Each shard and query block
    holds about `shard_values` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vector_df, n_shards = _partition_evenly(
        vectors, id_column, vector_column, shard_values
    )
    query_df, n_blocks = _partition_evenly(
        queries, id_column, vector_column, shard_values
    )
    vector_df = vector_df.select("id", "vector", col("part").alias("shard"))
    query_df = query_df.withColumns(
        {"home": random_int(n_shards, 1, "row"), "floor": lit(_NO_SCORE)}
    )

    n_home_blocks = math.ceil(n_blocks / n_shards)
    home_queries = query_df.withColumns(
        {"shard": col("home"), "block": col("part") % n_home_blocks}
    )
    hits = _search_shards(vector_df, home_queries, n_home_blocks, k)
    if n_shards > 1:
        hits = materialize(hits)
        kth_score = when(count("*") >= k, F.min("score"))
        bounded_df = query_df.join(
            hits.groupBy(col("query").alias("row")).agg(kth_score.alias("kth")),
            "row",
            "left",
        )
        fanout_queries = (
            bounded_df.withColumns(
                {"floor": coalesce("kth", "floor"), "block": col("part")}
            )
            .withColumn("shard", _explode_range(n_shards))
            .where("shard != home")
        )
        hits = hits.unionByName(_search_shards(vector_df, fanout_queries, n_blocks, k))
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class BoxTree:
    """A median-split k-d tree with a tight bounding box per node. The children of node n are 2n and 2n + 1."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = _LEAF_ROWS
    ):
        self.ids, self.vectors = ids, vectors
        self.n_leaves = 1 << (max(len(ids) // leaf_rows, 1).bit_length() - 1)
        self.members = [np.arange(len(ids))] * 2
        for node in range(1, self.n_leaves):
            rows = self.members[node]
            mid = len(rows) // 2
            order = np.argpartition(
                vectors[rows, np.ptp(vectors[rows], axis=0).argmax()], mid
            )
            self.members += [rows[order[:mid]], rows[order[mid:]]]
        self.low = np.array([vectors[rows].min(axis=0) for rows in self.members])
        self.high = np.array([vectors[rows].max(axis=0) for rows in self.members])
        self.leaves_scanned = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, cutoffs: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, vector ids and scores of each query's top k hits at or above its score cutoff.

        Uses best-first search: each query keeps its own frontier and expands the node with the highest upper bound.
        Queries advance in lockstep, and a query finishes when no remaining node can reach its k-th best score.
        """
        frontier = np.full((len(queries), 2 * self.n_leaves), _NO_SCORE)
        frontier[:, 1] = _MAX_SCORE
        scores = np.full((len(queries), k), _NO_SCORE)
        ids = np.zeros((len(queries), k), np.int64)
        active = np.arange(len(queries))
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            bounds = frontier[active, nodes]
            can_improve = (bounds > _NO_SCORE) & (
                bounds >= np.maximum(scores[active, -1], cutoffs[active])
            )
            node_order = np.argsort(nodes[can_improve])
            active = active[can_improve][node_order]
            nodes = nodes[can_improve][node_order]
            frontier[active, nodes] = _NO_SCORE

            n_internal = np.searchsorted(nodes, self.n_leaves)
            for children in (2 * nodes[:n_internal], 2 * nodes[:n_internal] + 1):
                frontier[active[:n_internal], children] = self._bound(
                    queries[active[:n_internal]], children
                )
            for start, stop in iter_run_bounds(nodes[n_internal:]):
                idx = active[n_internal + start : n_internal + stop]
                top_k = self._scan(
                    nodes[n_internal + start],
                    query_ids[idx],
                    queries[idx],
                    scores[idx],
                    ids[idx],
                )
                scores[idx], ids[idx] = top_k
        is_hit = (scores > _NO_SCORE) & (scores >= cutoffs[:, None])
        return np.nonzero(is_hit)[0], ids[is_hit], scores[is_hit]

    def _bound(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score, using the highest-scoring corner of its node's bounding box."""
        return _to_int64_scores(
            (queries * np.where(queries > 0, self.high[nodes], self.low[nodes])).sum(
                axis=1
            )
        )

    def _scan(
        self,
        leaf: int,
        qids: np.ndarray,
        queries: np.ndarray,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> tuple:
        """Score a leaf's vectors and merge them into the running top-k scores and ids."""
        self.leaves_scanned += len(queries)
        rows = self.members[leaf]
        leaf_scores = _to_int64_scores(queries @ self.vectors[rows].T)
        leaf_scores[qids[:, None] == self.ids[rows]] = _NO_SCORE
        to_merge = np.flatnonzero(leaf_scores.max(axis=1) >= scores[:, -1])
        all_scores = np.hstack([scores[to_merge], leaf_scores[to_merge]])
        all_ids = np.hstack(
            [ids[to_merge], np.tile(self.ids[rows], (len(to_merge), 1))]
        )
        best = np.lexsort((all_ids, ~all_scores))[:, : scores.shape[1]]
        scores[to_merge], ids[to_merge] = np.take_along_axis(
            all_scores, best, 1
        ), np.take_along_axis(all_ids, best, 1)
        return scores, ids


def _partition_evenly(
    df: DataFrame, id_column: str, vector_column: str, values_per_part: int
) -> tuple[DataFrame, int]:
    """Return the valid rows, each with a `row` id and a uniformly random `part`, and the number of parts."""
    valid_df = df.select(
        as_id(id_column).alias("id"),
        named(vector_column).cast("array<long>").alias("vector"),
    )
    valid_df = valid_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    indexed_df = materialize(valid_df.withColumn("row", monotonically_increasing_id()))
    n_values = collect_aggregates(
        indexed_df, ["count(*) * greatest(max(size(vector)), 16)"]
    )[0]
    n_parts = max(1, math.ceil(n_values / values_per_part))
    return indexed_df.withColumn("part", random_int(n_parts, 0, "row")), n_parts


def _explode_range(stop: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(stop - 1)))


def _search_shards(
    vector_df: DataFrame, query_df: DataFrame, n_blocks: int, k: int
) -> DataFrame:
    """Return the top k hits for each query row within its assigned `shard`."""

    def search_partition(batches: Batches) -> Iterator[list]:
        for tile in groups(batches, ["shard", "block"]):
            shard, block = tile.filter(tile["row"].is_null()), tile.filter(
                tile["row"].is_valid()
            )
            if not len(shard) or not len(block):
                continue
            vectors, queries = _to_exact_matrices(shard["vector"], block["vector"])
            tree = BoxTree(shard["id"].to_numpy(), vectors)
            row_ids, query_ids, cutoffs = (
                block[name].to_numpy() for name in ("row", "id", "floor")
            )
            for start in range(0, len(block), _QUERY_BATCH_SIZE):
                chunk = slice(start, start + _QUERY_BATCH_SIZE)
                query_idx, ids, scores = tree.search(
                    query_ids[chunk], queries[chunk], cutoffs[chunk], k
                )
                yield [
                    row_ids[chunk][query_idx],
                    query_ids[chunk][query_idx],
                    ids,
                    scores,
                ]

    tiles = vector_df.withColumn("block", _explode_range(n_blocks)).unionByName(
        query_df.select("id", "vector", "shard", "block", "row", "floor"),
        allowMissingColumns=True,
    )
    shuffled = tiles.repartition(
        cpu_bound_partition_count(tiles), "shard", "block"
    ).sortWithinPartitions("shard", "block")
    return map_arrow_partitions(shuffled, search_partition, _HITS_SCHEMA)


def _to_exact_matrices(vectors: pa.Array, queries: pa.Array) -> list[np.ndarray]:
    """Convert both columns to equal-width matrices: doubles if inner products stay exact, otherwise Python integers."""
    combined = pa.concat_arrays([vectors, queries])
    lengths = combined.value_lengths().to_numpy()
    matrix = np.zeros((len(combined), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        combined.flatten().to_numpy()
    )
    max_abs_score = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    return np.split(
        matrix.astype(float if max_abs_score < 2**53 else object), [len(vectors)]
    )


def _to_int64_scores(products: np.ndarray) -> np.ndarray:
    return (
        products.clip(-_MAX_SCORE, _MAX_SCORE) if products.dtype == object else products
    ).astype(np.int64)
