"""Near-duplicate detection using MinHash LSH with sequential Bayesian pruning and exact verification.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Documents whose signatures match in a band are assigned to the same bucket.
3. Each document is compared with the pivot (most central member) of each of its buckets. This takes linear work and
   connects the large duplicate groups.
4. All pairs in a bucket that are still unconnected are compared too, so step 3 loses no edges. Large buckets are
   split into tiles for this, and their size is never capped.

Signatures are compared in batches, stopping as soon as the posterior allows. Only the remaining pairs are verified
on their full shingle sets, and tasks emit only edges that merge two components.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    flatten,
    lit,
    nvl,
    posexplode,
    struct,
    substring,
    when,
    xxhash64,
)

from larkspur.functions.hashing import random_int
from larkspur.llm.batches import (
    Batches,
    to_list_array,
    from_bytes,
    groups,
    map_arrow_partitions,
    run_start_mask,
    split_batches,
    to_bytes,
)
from larkspur.llm.components import UnionFind, connected_components
from larkspur.llm.documents import select_id_and_text, row_keys, as_text, join_decisions
from larkspur.llm.minhash import SIGNATURE_DTYPE, MinHashConfig
from larkspur.plans.layout import cpu_bound_partition_count, spread
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize, store

_PAIRS_PER_BATCH = 500_000


@dataclass(frozen=True)
class TaskSizes:
    """Per-task working set: two blocks of `tile_rows` signatures, or sets with `cell_shingles` shingles in total."""

    tile_rows: int = 512
    cell_shingles: int = 400_000


def find_near_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    sizes: TaskSizes = TaskSizes(),
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `text_hash`, `n_shingles`, `component_id` (the smallest id in the component) and `kept`.

    Texts that are null or contain no words have no shingles and are never matched. Rows with a null id are never
    matched either; they are kept, with a null component. Rows with the same id share their edges, and identical rows
    are kept or dropped together. Other columns are ignored.
    """
    sketches = _compute_signatures(docs, config, id_column, text_column)
    members = _find_bucket_members(
        sketches.where("doc_id = node AND n_shingles > 0"), config
    )
    pivots = _select_pivots(members)
    texts = join_lookup(
        select_id_and_text(docs, id_column, text_column),
        pivots.select("doc_id").distinct(),
        ["doc_id"],
        "semi",
    )
    verifier = _CandidateVerifier(
        config,
        sizes,
        _candidates(sketches, pivots, sizes),
        store(texts, "candidate-texts"),
    )

    pivot_buckets = pivots.selectExpr(
        "pivot AS bucket",
        "0 AS band",
        "doc_id",
        "doc_id AS root",
        "doc_id = pivot AS probes",
    )
    roots = connected_components(verifier.links(pivot_buckets))
    roots = connected_components(
        roots.union(verifier.links(_find_unresolved_buckets(members, roots)))
    )

    labelled = join_lookup(sketches, roots, ["node"]).withColumn(
        "component_id", coalesce("root", "node")
    )
    return labelled.selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns."""
    keys = row_keys(id_column, text_column)
    duplicates = find_near_duplicate_groups(docs, config, id_column, text_column).where(
        "NOT kept"
    )
    return join_decisions(
        docs, duplicates.select(*keys).distinct(), keys, "anti"
    ).select("document.*")


def _compute_signatures(
    docs: DataFrame, config: MinHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Compute each row's MinHash `signature` and its `node`, the smallest id with the same shingle set."""

    def sketch_partition(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text", 1 << 19):
            n_shingles, digests, signatures = config.sketch(batch["text"])
            packed = from_bytes(
                signatures.ravel(), np.arange(len(batch) + 1) * config.n_hashes
            )
            yield [batch["doc_id"], batch["text_hash"], n_shingles, digests, packed]

    keys = (key.alias(name) for name, key in row_keys(id_column, text_column).items())
    texts = spread(docs.select(*keys, as_text(text_column).alias("text")))
    schema = (
        "doc_id long, text_hash long, n_shingles long, digest binary, signature binary"
    )
    sketches = store(map_arrow_partitions(texts, sketch_partition, schema), "sketches")
    sketches = sketches.withColumn(
        "digest", when(col("doc_id").isNotNull(), col("digest"))
    )
    digest_groups = (
        sketches.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), _size())
    )
    return join_lookup(
        sketches, digest_groups.where("size > 1").drop("size"), ["digest"]
    ).withColumn("node", nvl("node", "doc_id"))


def _find_bucket_members(sketches: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return `doc_id`, `band`, `bucket` and bucket `size` for LSH buckets with more than one document."""
    band_bytes = config.band_hashes * SIGNATURE_DTYPE.itemsize
    keys = (
        xxhash64(lit(i), substring("signature", i * band_bytes + 1, band_bytes))
        for i in range(config.n_bands)
    )
    banded = sketches.select("doc_id", posexplode(array(*keys)).alias("band", "bucket"))
    shared_buckets = store(
        banded.groupBy("bucket").agg(_size()).where("size > 1"), "buckets"
    )
    return store(
        join_lookup(banded, shared_buckets, ["bucket"], "inner").distinct(), "members"
    )


def _select_pivots(members: DataFrame) -> DataFrame:
    """Pair each `doc_id` with the `pivot` of each of its buckets.

    The pivot is the member with the highest `centrality`, the total size of the buckets it belongs to.
    """
    scored = members.withColumn(
        "centrality", F.sum("size").over(Window.partitionBy("doc_id"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(struct("centrality", col("doc_id").alias("pivot"))).alias("best")
    )
    with_pivots = join_lookup(members, pivots.select("bucket", "best.*"), ["bucket"])
    return materialize(with_pivots.select("doc_id", "pivot", "centrality").distinct())


def _candidates(sketches: DataFrame, pivots: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Return each candidate's `signature` and `cell`, the partition key under which probes are verified against it.

    Documents with the same primary pivot are co-located in as few cells as their size allows, which limits how many
    cells each text is replicated to.
    """
    primary_pivots = pivots.groupBy("doc_id").agg(
        F.max(struct("centrality", "pivot"))["pivot"].alias("home")
    )
    assigned = join_lookup(
        sketches.select("doc_id", "n_shingles", "signature"),
        primary_pivots,
        ["doc_id"],
        "inner",
    )
    assigned = materialize(assigned.distinct())
    cell_counts = assigned.groupBy("home").agg(
        ceil(F.sum("n_shingles") / sizes.cell_shingles).alias("n_cells")
    )
    cell = xxhash64("home", random_int(coalesce("n_cells", lit(1)), 0, "doc_id"))
    return join_lookup(assigned, cell_counts.where("n_cells > 1"), ["home"]).select(
        "doc_id", "signature", cell.alias("cell")
    )


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components, flagging those outside the largest as `probes`."""
    labelled = join_lookup(
        members, roots.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    labelled = labelled.select(
        "bucket", "band", "doc_id", coalesce("root", "doc_id").alias("root")
    )
    root_counts = labelled.groupBy("bucket", "root").agg(_size())
    bucket_stats = root_counts.groupBy("bucket").agg(
        F.max(struct("size", "root"))["root"].alias("largest"), _size()
    )
    unresolved = join_lookup(
        labelled, bucket_stats.where("size > 1").drop("size"), ["bucket"], "inner"
    )
    return materialize(
        unresolved.withColumn("probes", col("root") != col("largest")).drop("largest")
    )


def _size() -> Column:
    return F.count("*").alias("size")


@dataclass(frozen=True)
class _CandidateVerifier:
    """Prunes candidate pairs by signature, then verifies the remaining pairs on their full texts."""

    similarity: MinHashConfig
    sizes: TaskSizes
    candidates: DataFrame
    texts: DataFrame

    def links(self, members: DataFrame) -> DataFrame:
        """Return enough edges to connect each probe to the near duplicates in its bucket with a different `root`."""
        return self._confirm(self._prune(self._tiles(members)))

    def _tiles(self, members: DataFrame) -> DataFrame:
        """Split each bucket into a grid of tiles that pairs every block of probes with every block of members."""
        n_blocks = (
            ceil(n / self.sizes.tile_rows) for n in (count_if("probes"), F.count("*"))
        )
        grids = members.groupBy("bucket").agg(
            *(n.alias(name) for n, name in zip(n_blocks, ("height", "width")))
        )
        with_grid = join_lookup(members, grids.where("width > 1"), ["bucket"]).fillna(
            1, ["height", "width"]
        )
        row = random_int(col("height"), 1, "doc_id")
        column = random_int(col("width"), 2, "doc_id")
        with_grid = with_grid.join(self.candidates, "doc_id").withColumns(
            {"row": row, "column": column}
        )
        member_tiles = "transform(sequence(0, height - 1), i -> i * width + column)"
        probe_tiles = (
            "if(probes, sequence(row * width, (row + 1) * width - 1), array())"
        )
        return with_grid.selectExpr(
            "*", f"explode(array_union({member_tiles}, {probe_tiles})) AS tile"
        ).selectExpr(
            *(
                "bucket",
                "band",
                "tile",
                "doc_id",
                "root",
                "cell",
                "signature",
                "probes",
            ),
            "probes AND tile div width = row AS is_probe",
            "tile % width = column AS is_member",
        )

    def _prune(self, tiles: DataFrame) -> DataFrame:
        """Prune pairs by signature and group the remaining ones into verification requests.

        Each request has a probe document, a cell and the probe's targets in that cell (`partners`). Each target also
        gets a row of its own, with no partners.
        """
        config = self.similarity
        keys = ["bucket", "band", "tile"]

        def prune_partition(batches: Batches) -> Iterator[list]:
            buffer, n_pairs = [], 0
            for tile in groups(batches, keys):
                buffer.append(_filter_candidate_pairs(tile, config))
                n_pairs += buffer[-1].shape[1]
                if n_pairs + len(buffer) > _PAIRS_PER_BATCH:
                    yield from _group_probe_requests(*np.hstack(buffer))
                    buffer, n_pairs = [], 0
            if buffer:
                yield from _group_probe_requests(*np.hstack(buffer))

        partitioned = tiles.repartition(
            cpu_bound_partition_count(tiles), *keys
        ).sortWithinPartitions(*keys)
        requests = map_arrow_partitions(
            partitioned, prune_partition, "doc_id long, cell long, partners array<long>"
        )
        by_role = requests.groupBy(
            "doc_id", "cell", col("partners").isNotNull().alias("is_visitor")
        )
        return store(
            by_role.agg(flatten(collect_list("partners")).alias("partners")), "visits"
        )

    def _confirm(self, requests: DataFrame) -> DataFrame:
        """Verify requests on full shingle sets. A task holds one cell's targets in memory and streams the probes."""
        config = self.similarity

        def verify_partition(batches: Batches) -> Iterator[list]:
            rows = (
                row
                for batch in batches
                for row in zip(*(column.to_pylist() for column in batch.columns))
            )
            for _, cell_rows in groupby(rows, key=lambda row: row[0]):
                yield _verify_cell_pairs((row[1:] for row in cell_rows), config).stars()

        joined = requests.join(self.texts.distinct(), "doc_id")
        cells = joined.repartition(
            cpu_bound_partition_count(requests), "cell"
        ).sortWithinPartitions("cell", "is_visitor")
        rows = cells.select("cell", "doc_id", col("text").cast("binary"), "partners")
        return store(
            map_arrow_partitions(rows, verify_partition, "node long, root long"),
            "links",
        )


def _filter_candidate_pairs(tile: pa.RecordBatch, config: MinHashConfig) -> np.ndarray:
    """Return the probe ids, target cells and target ids of the pairs in a tile that pass Bayesian pruning."""
    ids, roots, cells, probes, is_probe, is_member = (
        tile[name].to_numpy(zero_copy_only=False)
        for name in ("doc_id", "root", "cell", "probes", "is_probe", "is_member")
    )
    signatures = (
        to_bytes(tile["signature"])[0].view(SIGNATURE_DTYPE).reshape(len(ids), -1)
    )
    left = np.flatnonzero(is_probe)[:, None]
    right = np.flatnonzero(is_member)
    # Compare two probes only once, and compare a pair that matches in several bands only in the first of them.
    should_compare = (roots[left] != roots[right]) & (
        ~probes[right] | (ids[left] < ids[right])
    )
    keys = config.band_keys(signatures, tile["band"][0].as_py())
    should_compare &= (keys[:, left] != keys[:, None, right]).all(axis=0)
    rows, columns = np.nonzero(should_compare)
    probe_indices, target_indices = config.survivors(
        signatures, left[rows, 0], right[columns]
    )
    return np.array([ids[probe_indices], cells[target_indices], ids[target_indices]])


def _group_probe_requests(
    probes: np.ndarray, cells: np.ndarray, targets: np.ndarray
) -> Iterator[list]:
    order = np.lexsort((cells, targets))
    unique_indices = order[run_start_mask(targets[order], cells[order])]
    yield [targets[unique_indices], cells[unique_indices], None]
    order = np.lexsort((cells, probes))
    starts = np.flatnonzero(run_start_mask(probes[order], cells[order]))
    yield [
        probes[order[starts]],
        cells[order[starts]],
        to_list_array(targets[order], np.append(starts, len(order))),
    ]


def _verify_cell_pairs(
    cell_rows: Iterator[tuple[int, bytes, list[int]]], config: MinHashConfig
) -> UnionFind:
    """Verify one cell's pairs by exact similarity and return a union-find of the matches.

    Target rows must precede probe rows. Pairs that are already connected are skipped.
    """
    union_find = UnionFind()
    targets = defaultdict(list)
    shingle_ids = defaultdict(count().__next__)
    for doc_id, text, target_ids in cell_rows:
        shingles = config.shingles(text)
        if not target_ids:
            targets[doc_id].append(
                np.fromiter(
                    map(shingle_ids.__getitem__, shingles), np.intp, len(shingles)
                )
            )
            continue
        is_shared = np.zeros(len(shingle_ids), bool)
        is_shared[
            [
                shingle_id
                for shingle_id in map(shingle_ids.get, shingles)
                if shingle_id is not None
            ]
        ] = True
        for target_id in target_ids:
            for target_shingles in (
                targets[target_id]
                if union_find.root(target_id) != union_find.root(doc_id)
                else ()
            ):
                if config.is_link(
                    np.count_nonzero(is_shared[target_shingles]),
                    len(shingles),
                    len(target_shingles),
                ):
                    union_find.join(doc_id, target_id)
    return union_find
