"""Exact substring deduplication across documents, using log-structured levels of suffix arrays.

Suffixes are sharded by content (see `fragments`), so identical substrings land in the same shard regardless of their
source partition. In each shard, every new batch gets a suffix array and is merge-scanned against the existing levels,
and levels of equal size are merged (see `suffix_levels`). A `RepeatIndex` keeps levels between runs with the same merge
policy, so incremental runs only build suffix arrays for new documents.

Duplicates cannot skew a shard: identical fragments are resolved at every shuffle stage and then routed by document.
Hot anchors, which occur in many different contexts, are detected up front and their windows are routed individually.
"""

import math
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain
from typing import Self

import numpy as np
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    crc32,
    desc,
    lit,
    shiftleft,
    shiftright,
    sort_array,
)

from larkspur.functions.hashing import random_uniform
from larkspur.llm.batches import (
    Batches,
    to_list_array,
    from_bytes,
    map_arrow_partitions,
    lengths_to_offsets,
    iter_run_bounds,
    split_batches,
    to_bytes,
)
from larkspur.llm.documents import as_bytes, as_id
from larkspur.llm.fragments import SETTLED, Fragments, WindowSizes, cut, batch_fragments
from larkspur.llm.suffix_levels import Spans, SuffixLevels
from larkspur.plans.bounded import inline_table, collect_aggregates
from larkspur.plans.layout import core_count, spread
from larkspur.plans.workspace import store
from larkspur.sources.folders import next_version
from larkspur.sources.tables import read_table, write_table

_SHUFFLE_BLOCK_SCHEMA = "task int, numbers binary, text binary"
_MATCHES_SCHEMA = "doc_id long, place long, length int, task int, suffixes binary"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, removed_starts array<int>, removed_ends array<int>, remaining binary"
_LEVEL_SCHEMA = "task int, suffixes binary"
_MANIFEST_SCHEMA = (
    "min_bytes int, n_shards int, shard_fragments long, hot_anchors array<long>, "
    "levels array<struct<n_additions: long, name: string>>"
)

# Maximum destinations per task, and fragments partitioned at a time. Together they keep shuffle blocks large enough
# to compress well. If there are more shards than the fan-out, the shuffle runs in multiple stages.
_FAN_OUT = 512
_FRAGMENTS_PER_BLOCK = 120_000

_BATCHES_PER_SHARD = 6
_MAX_HOT_ANCHORS = 1 << 20

# Expected number of sample hits for an anchor that would fill a quarter of a shard on its own.
_HOT_ANCHOR_SAMPLE_HITS = 64


@dataclass(frozen=True)
class RepeatIndex:
    """A sharded suffix array index. Each entry of `levels` pairs a number of `add` calls with their stored suffixes.

    New levels live in the session's checkpoint directory. `saved_in` lists the persistent paths of the oldest levels.
    """

    windows: WindowSizes
    n_shards: int
    shard_fragments: int
    hot_anchors: np.ndarray
    levels: tuple[tuple[int, DataFrame], ...] = ()
    saved_in: tuple[str, ...] = ()

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        min_bytes: int = 50,
        *,
        growth: float = 1.0,
        shard_bytes: int = 4 << 20,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Self:
        """Create an empty index for matches of at least `min_bytes`, sized for `growth` times the text in `docs`.

        Each shard indexes about `shard_bytes` of text and needs roughly 25 times that in memory.
        """
        windows = WindowSizes(min_bytes)
        texts = _select_texts(docs, id_column, text_column)
        n_bytes = growth * (collect_aggregates(texts, ["sum(length(text))"])[0] or 0)
        n_shards = max(math.ceil(n_bytes / shard_bytes), core_count(docs))
        shard_fragments = math.ceil(2 * shard_bytes / windows.anchor_places)
        return cls(
            windows,
            n_shards,
            shard_fragments,
            _find_hot_anchors(texts, windows, shard_fragments / 4 / growth),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the index from the last successful `save` to `path`."""
        min_bytes, n_shards, shard_fragments, hot_anchors, entries = read_table(
            spark, f"{path}/manifest"
        ).first()
        level_paths = tuple(f"{path}/levels/{level.name}" for level in entries)
        levels = tuple(
            zip(
                (level.n_additions for level in entries),
                map(spark.read.schema(_LEVEL_SCHEMA).parquet, level_paths),
            )
        )
        return cls(
            WindowSizes(min_bytes),
            n_shards,
            shard_fragments,
            np.array(hot_anchors, np.int64),
            levels,
            level_paths,
        )

    def save(self, spark: SparkSession, path: str) -> Self:
        """Save the index to `path` for later sessions, and return it reloaded from there.

        Only levels missing from `path` are written. The manifest is written last, so a failed save is harmless.
        """
        levels_dir = f"{path}/levels"
        level_paths = [
            level_path
            for level_path in self.saved_in
            if posixpath.dirname(level_path) == levels_dir
        ]
        for _, level in self.levels[len(level_paths) :]:
            level_paths.append(next_version(spark, levels_dir))
            level.write.parquet(level_paths[-1], compression="zstd")
        entries = [
            (n_additions, posixpath.basename(level_path))
            for (n_additions, _), level_path in zip(self.levels, level_paths)
        ]
        manifest = (
            self.windows.length,
            self.n_shards,
            self.shard_fragments,
            self.hot_anchors.tolist(),
            entries,
        )
        write_table(
            inline_table(spark, [manifest], _MANIFEST_SCHEMA), f"{path}/manifest"
        )
        return self.load(spark, path)

    def clean(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Deduplicate `docs` as in `remove_repeats`, also matching against the documents already indexed."""
        texts = _with_origins(_select_texts(docs, id_column, text_column))
        return _remove_spans(texts, self._scan(texts, None))

    def add(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> tuple[DataFrame, Self]:
        """Return the result of `clean` and a new index that includes `docs`. Later additions should have larger ids."""
        n_retained, n_additions = len(self.levels), 1
        while n_retained and self.levels[n_retained - 1][0] == n_additions:
            n_retained = n_retained - 1
            n_additions = 2 * n_additions
        texts = _with_origins(_select_texts(docs, id_column, text_column))
        matches = self._scan(texts, n_retained)
        level = matches.where("suffixes IS NOT NULL").select("task", "suffixes")
        new_index = replace(
            self,
            levels=(*self.levels[:n_retained], (n_additions, level)),
            saved_in=self.saved_in[:n_retained],
        )
        return _remove_spans(texts, matches), new_index

    def _scan(self, texts: DataFrame, merge_from: int | None) -> DataFrame:
        """Find duplicate spans. Optionally emit each shard's new suffixes merged with levels from `merge_from` on."""
        windows = self.windows
        batch_size = self.shard_fragments // _BATCHES_PER_SHARD

        def to_match_columns(spans: Spans) -> list:
            return [*spans, None, None]

        def scan_shard(batches: Batches) -> Iterator[list]:
            stored_levels, fragment_batches = [], []
            for batch in batches:
                stored_levels += batch["suffixes"].drop_null().to_pylist()
                if batch["suffixes"].null_count:
                    fragment_batches = chain(
                        [batch.filter(batch["suffixes"].is_null())], batches
                    )
                    break
            suffix_levels = SuffixLevels(windows, stored_levels)
            for block in batch_fragments(
                _unpack_fragments(fragment_batches, windows), batch_size
            ):
                duplicates = block.take(np.flatnonzero(block.anchor == SETTLED))
                yield to_match_columns(
                    (
                        duplicates.doc,
                        duplicates.place,
                        duplicates.n_windows + windows.length - 1,
                    )
                )
                yield from map(
                    to_match_columns,
                    suffix_levels.add(
                        block.take(np.flatnonzero(block.anchor != SETTLED))
                    ),
                )
            if merge_from is not None:
                yield [
                    None,
                    None,
                    None,
                    [TaskContext.get().partitionId()],
                    [suffix_levels.merge_from(merge_from).tobytes()],
                ]

        shard_inputs = self._parcels(texts).withColumns(
            {"age": lit(0), "suffixes": lit(None).cast("binary")}
        )
        for n_additions, level in self.levels:
            shard_inputs = shard_inputs.unionByName(
                level.withColumn("age", lit(n_additions)), allowMissingColumns=True
            )
        shards = shard_inputs.repartitionById(self.n_shards, "task")
        if self.levels:
            shards = shards.sortWithinPartitions(desc("age"))
        return store(
            map_arrow_partitions(shards, scan_shard, _MATCHES_SCHEMA), "repeats"
        )

    def _parcels(self, texts: DataFrame) -> DataFrame:
        """Return all fragments as compressed shuffle blocks, with the destination shard in `task`."""
        windows, n_shards = self.windows, self.n_shards
        hot_anchors_bc = texts.sparkSession.sparkContext.broadcast(self.hot_anchors)

        def route_fragments(batches: Batches) -> Iterator[Fragments]:
            hot_anchors = np.append(hot_anchors_bc.value, np.iinfo(np.int64).max)
            for fragments in cut(batches, windows):
                is_hot, chunks = hot_anchors[
                    hot_anchors.searchsorted(fragments.route)
                ] == fragments.route, [fragments]
                if is_hot.any():
                    hot_windows = fragments.take(np.flatnonzero(is_hot)).single_windows(
                        windows
                    )
                    chunks = [fragments.take(np.flatnonzero(~is_hot)), hot_windows]
                yield from (
                    chunk._replace(route=chunk.route % n_shards) for chunk in chunks
                )

        # Map-side deduplication depends on row order. Sort so that a retried task produces the same output.
        def build_shuffle_stage(stride: int) -> DataFrame:
            if stride * _FAN_OUT >= n_shards:
                sorted_texts = spread(
                    texts.where("doc_id IS NOT NULL")
                ).sortWithinPartitions("doc_id", "origin")
                return map_arrow_partitions(
                    sorted_texts,
                    lambda batches: _partition_fragments(
                        route_fragments(batches), stride, n_shards
                    ),
                    _SHUFFLE_BLOCK_SCHEMA,
                )
            upstream = (
                build_shuffle_stage(stride * _FAN_OUT)
                .repartitionById(n_shards, "task")
                .sortWithinPartitions("numbers")
            )
            return map_arrow_partitions(
                upstream,
                lambda batches: _partition_fragments(
                    _unpack_fragments(batches, windows), stride, n_shards
                ),
                _SHUFFLE_BLOCK_SCHEMA,
            )

        return build_shuffle_stage(1)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns, per row: `doc_id`, `n_bytes`, the maximal removed ranges as `removed_starts` and `removed_ends`, and the
    `remaining` UTF-8 bytes. Matching is byte-wise on the original input, so a removal may split a multi-byte character.

    Null text is treated as empty. Rows with a null id are left intact and never matched against. Matches within a text,
    or between rows with the same id, do not count. Other columns are ignored.
    """
    index = RepeatIndex.plan(
        docs, min_bytes, id_column=id_column, text_column=text_column
    )
    return index.clean(docs, id_column, text_column)


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        as_id(id_column).alias("doc_id"),
        lit(0).alias("origin"),
        as_bytes(text_column).alias("text"),
    )


def _with_origins(texts: DataFrame) -> DataFrame:
    """If ids are not unique, put a text checksum in the high 32 bits of `origin` to disambiguate span positions."""
    has_duplicate_ids = collect_aggregates(
        texts, ["count(doc_id) > count(DISTINCT doc_id)"]
    )[0]
    checksum = crc32("text") % (1 << 31) if has_duplicate_ids else lit(0)
    return texts.withColumn("origin", _to_high_bits(checksum))


def _to_high_bits(value: Column) -> Column:
    return shiftleft(value.cast("long"), 32)


def _find_hot_anchors(
    texts: DataFrame, windows: WindowSizes, min_fragments: float
) -> np.ndarray:
    """Sample the texts for anchors shared by many distinct fragments. These affect routing only, never results."""

    def count_anchors(batches: Batches) -> Iterator[list]:
        for block in batch_fragments(cut(batches, windows), _FRAGMENTS_PER_BLOCK):
            yield np.unique(block.route[~block.is_repeat()], return_counts=True)

    fraction = min(1.0, _HOT_ANCHOR_SAMPLE_HITS / min_fragments)
    sample = texts.where(
        col("doc_id").isNotNull() & (random_uniform(0, "doc_id") < fraction)
    )
    counts = (
        map_arrow_partitions(sample, count_anchors, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
    )
    hot_anchors = (
        counts.where(col("n") >= fraction * min_fragments)
        .orderBy(desc("n"))
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors.toArrow()["anchor"].to_numpy())


def _partition_fragments(
    chunks: Iterable[Fragments], stride: int, n_shards: int
) -> Iterator[list]:
    """Pack fragments into shuffle blocks per range of `stride` shards. A task targets one fixed partition per range."""
    compressor = zstandard.ZstdCompressor(level=1)
    partition_id = TaskContext.get().partitionId()
    parent_stride = stride * _FAN_OUT
    parent_start = (
        partition_id // parent_stride * parent_stride if parent_stride < n_shards else 0
    )
    for block in batch_fragments(chunks, _FRAGMENTS_PER_BLOCK):
        is_duplicate = block.is_repeat()
        duplicates = block.take(np.flatnonzero(is_duplicate)).settled()
        duplicates = duplicates._replace(
            route=parent_start
            + duplicates.route % min(parent_stride, n_shards - parent_start)
        )
        block = Fragments.joined(
            [block.take(np.flatnonzero(~is_duplicate)), duplicates]
        )
        block = block.take(np.argsort(block.route // stride, kind="stable"))
        shuffle_blocks = []
        for start, stop in iter_run_bounds(block.route // stride):
            first_shard = block.route[start] // stride * stride
            target_partition = first_shard + partition_id % min(
                stride, n_shards - first_shard
            )
            shuffle_blocks.append(
                (target_partition, *block.take(slice(start, stop)).pack(compressor))
            )
        yield list(zip(*shuffle_blocks))


def _unpack_fragments(batches: Iterable, windows: WindowSizes) -> Iterator[Fragments]:
    decompressor = zstandard.ZstdDecompressor()
    for batch in batches:
        for numbers, text in zip(batch["numbers"], batch["text"]):
            yield Fragments.unpack(
                numbers.as_buffer(), text.as_buffer(), windows, decompressor
            )


def _remove_spans(texts: DataFrame, matches: DataFrame) -> DataFrame:
    def clean_partition(batches: Batches) -> Iterator[list]:
        for batch in split_batches(batches, "text"):
            data, offsets = to_bytes(batch["text"])
            spans = batch["spans"].flatten().to_numpy()
            row_indices = np.repeat(
                np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
            )
            starts = offsets[row_indices] + (spans >> 32)
            running_max_end = np.maximum.accumulate(starts + (spans & 0xFFFFFFFF))
            is_range_start = (np.diff(row_indices, prepend=-1) > 0) | (
                starts > np.roll(running_max_end, 1)
            )
            row_indices, starts, ends = (
                row_indices[is_range_start],
                starts[is_range_start],
                running_max_end[np.roll(is_range_start, -1)],
            )

            edges = np.concatenate(
                [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
            )
            keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
            row_bounds = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            remaining = from_bytes(
                data[keep_mask], offsets - lengths_to_offsets(ends - starts)[row_bounds]
            )
            removed = (
                to_list_array(positions - offsets[row_indices], row_bounds)
                for positions in (starts, ends)
            )
            yield [batch["doc_id"], np.diff(offsets), *removed, remaining]

    origin = _to_high_bits(shiftright("place", 32))
    packed_span = _to_high_bits(col("place") - origin) + col("length")
    spans = matches.where("doc_id IS NOT NULL").select(
        "doc_id", origin.alias("origin"), packed_span.alias("span")
    )
    spans_by_doc = spans.repartition("doc_id", "origin").groupBy("doc_id", "origin")
    joined = texts.join(
        spans_by_doc.agg(sort_array(collect_set("span")).alias("spans")),
        ["doc_id", "origin"],
        "left",
    )
    return map_arrow_partitions(joined, clean_partition, _CLEANED_SCHEMA)
