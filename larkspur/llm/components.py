"""Connected components of an edge list, using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, expr, posexplode

from larkspur.llm.batches import Batches, map_arrow_partitions
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize

_NODES_PER_BATCH = 500_000


class UnionFind:
    """Task-local disjoint sets, each represented by its smallest member."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def root(self, node: int) -> int:
        """Return the smallest member of the node's set."""
        while (parent := self.parents.get(node, node)) != node:
            grandparent = self.parents.get(parent, parent)
            self.parents[node] = grandparent
            node = grandparent
        return node

    def join(self, left: int, right: int) -> None:
        """Merge the sets containing the two nodes."""
        low, high = sorted((self.root(left), self.root(right)))
        if low != high:
            self.parents[high] = low

    def stars(self) -> list[list[int]]:
        """Return the non-root nodes and their roots as parallel lists."""
        nodes = list(self.parents)
        return [nodes, list(map(self.root, nodes))]


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `root`, the smallest id in its component, given edges as two id columns.

    The edge count never grows, and the edges of a high-degree node are never collected into a single task.
    """

    def contract_partition(batches: Batches) -> Iterator[list]:
        forest = UnionFind()
        for batch in batches:
            for src, dst in zip(*(column.to_pylist() for column in batch.columns)):
                forest.join(src, dst)
            if len(forest.parents) > _NODES_PER_BATCH:
                yield forest.stars()
                forest = UnionFind()
        yield forest.stars()

    edges = materialize(
        map_arrow_partitions(
            input_edges.hint("rebalance"), contract_partition, "node long, root long"
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_node", "id"))
    return (
        endpoints.groupBy("id")
        .agg(expr("sum(is_node) + max(1 - is_node) AS roles"))
        .where("roles > 1")
        .isEmpty()
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the minimum root of its root."""
    joined_df = join_lookup(
        edges, _min_roots(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return materialize(
        joined_df.select("node", coalesce("least", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node, and all its other roots, to its minimum root."""
    joined_df = join_lookup(edges, _min_roots(edges), ["node"])
    return materialize(
        joined_df.selectExpr(
            "if(root = least, node, root) AS node", "least AS root"
        ).distinct()
    )
