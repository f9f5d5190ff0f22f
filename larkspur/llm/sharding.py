"""Partition documents into size-balanced shards of similar documents, using a k-d tree over their metadata.

Each node covers a range of shard ids. It is split along its widest dimension, relative to the whole corpus, at the
exact byte-weighted median; a node with an odd number of shards is split at the corresponding quantile. All nodes on a
level are split together: a histogram narrows each median down to one bin, and only that bin is sorted.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    crc32,
    expr,
    floor,
    least,
    length,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    try_divide,
    when,
    xxhash64,
)

from larkspur.llm.documents import as_bytes, as_id, as_text, join_decisions
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.layout import spread
from larkspur.plans.lookup import join_lookup
from larkspur.plans.ordering import number_rows, running_totals
from larkspur.plans.workspace import materialize
from larkspur.sources.tables import write_table

_BINS = 1024
_SORT_COLUMNS = ("value", "text_crc32", "doc_id", "row")

# A split point may move by up to this fraction of a shard to keep duplicate texts together.
_SIZE_TOLERANCE = 0.01


def text_dimensions(text_column: str = "text") -> dict[str, Column]:
    """Return dimensions that depend only on the text: log size, non-ASCII byte fraction and log mean line length."""
    text = as_text(text_column)
    size = octet_length(text) + 1
    n_lines = size - octet_length(replace(text, lit("\n")))
    return {
        "log_size": log(size),
        "wide_share": 1 - (length(text) + 1) / size,
        "log_line": log(size / n_lines),
    }


def assign_shards(
    docs: DataFrame,
    dimensions: Mapping[str, Column],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `size` (UTF-8 bytes + 1), `text_crc32`, `shard` and 0-based `slot` within the shard.

    Splitting stops when leaves hold `target_bytes`, or 1 / `n_shards` of the total bytes. Non-numeric dimensions are
    ordered by hash, and null or non-finite values sort first. Duplicate texts with identical metadata share a shard,
    unless there are enough to skew it, in which case they are split by id.

    Null text has size 1. Slots are contiguous, and rows with a null or duplicate id each get their own. Other columns
    are ignored. Shards can only be empty if there are too few documents, or a document is larger than a shard.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give some dimensions, and either a positive target_bytes or a positive n_shards"
        )
    axes = [f"x{axis}" for axis in range(len(dimensions))]
    points = _build_points(
        docs, dict(zip(axes, dimensions.values())), id_column, text_column
    )
    total_bytes, *ranges = collect_aggregates(
        points, ["sum(size)", *(f"array(min({x}), max({x}))" for x in axes)]
    )
    n_shards = n_shards or max(1, math.ceil((total_bytes or 0) / target_bytes))

    scaled = {
        x: _min_max_scale(col(x), low or 0.0, high or 0.0)
        for x, (low, high) in zip(axes, ranges)
    }
    points = points.withColumns({**scaled, "shard": lit(0), "n_shards": lit(n_shards)})
    for _ in range((n_shards - 1).bit_length() if total_bytes else 0):
        points = materialize(_split_nodes(points, axes))
    numbered = number_rows(
        points.drop(*axes), ["shard"], ["text_crc32", "doc_id", "row"]
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (col("place") - 1).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    assignment: DataFrame,
    output_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write `docs` to `output_path`, partitioned by the shards from `assign_shards`, with each file sorted by slot.

    Returns the written table: all input columns plus `shard`, which replaces any column of that name. Large shards are
    written by multiple tasks. Rows with the same id and text, including nulls, are indistinguishable and all go to
    their lowest assigned shard. Rows missing from `assignment` are written to the null shard partition.
    """
    join_keys = _document_key_columns(id_column, text_column)
    shard_lookup = (
        assignment.groupBy(*join_keys)
        .agg(F.min(struct("shard", "slot")).alias("place"))
        .select(*join_keys, "place.*")
    )
    sharded_docs = (
        join_decisions(docs, shard_lookup, join_keys, "left")
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "slot")
    )
    columns = (
        col("document")[name].alias(name)
        for name in docs.columns
        if name.lower() != "shard"
    )
    return write_table(sharded_docs.select(*columns, "shard"), output_path, ["shard"])


def _document_key_columns(id_column: str, text_column: str) -> dict[str, Column]:
    text = as_bytes(text_column)
    return {
        "doc_id": as_id(id_column),
        "size": length(text).cast("long") + 1,
        "text_crc32": crc32(text),
    }


def _build_points(
    docs: DataFrame, axes: Mapping[str, Column], id_column: str, text_column: str
) -> DataFrame:
    def to_coordinate(dimension: Column, dtype: str) -> Column:
        if dtype.startswith(
            ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
        ):
            number = dimension.cast("double")
            return when(F.abs(number) < math.inf, number)
        return when(dimension.isNotNull(), xxhash64(dimension).cast("double"))

    dtypes = [dtype for _, dtype in docs.select(*axes.values()).dtypes]
    points = spread(docs).select(
        *(
            key.alias(name)
            for name, key in _document_key_columns(id_column, text_column).items()
        ),
        monotonically_increasing_id().alias("row"),
        *(
            to_coordinate(dimension, dtype).alias(x)
            for (x, dimension), dtype in zip(axes.items(), dtypes)
        ),
    )
    return materialize(points)


def _min_max_scale(value: Column, low: Column | float, high: Column | float) -> Column:
    return coalesce(try_divide(value - low, lit(high - low)), lit(0.0))


def _split_nodes(points: DataFrame, axes: list[str]) -> DataFrame:
    """Assign each point to a child of its node. A single-shard node has an empty left child, so it is unchanged."""
    extents = (
        struct(
            (F.max(x) - F.min(x)).alias("width"),
            lit(axis).alias("axis"),
            F.min(x).alias("low"),
        )
        for axis, x in enumerate(axes)
    )
    widest_axes = (
        points.groupBy("shard")
        .agg(array_max(array(*extents)).alias("widest"))
        .select("shard", "widest.*")
    )
    projected = join_lookup(points, widest_axes, ["shard"]).withColumn(
        "value", array(*axes)[col("axis")]
    )
    scaled_value = _min_max_scale(col("value"), col("low"), col("low") + col("width"))
    binned = projected.withColumn("bin", floor(_BINS * scaled_value))

    n_left = expr("int(n_shards div 2)")
    is_left = struct(*_SORT_COLUMNS) < col("cut")
    child_columns = {
        "shard": when(is_left, col("shard")).otherwise(col("shard") + n_left),
        "n_shards": when(is_left, n_left).otherwise(col("n_shards") - n_left),
    }
    split_points = _weighted_medians(binned.where("n_shards > 1"))
    return (
        join_lookup(binned, split_points, ["shard"])
        .withColumns(child_columns)
        .select(*points.columns)
    )


def _weighted_medians(binned: DataFrame) -> DataFrame:
    """Return each node's split point as `cut`: the `_SORT_COLUMNS` key that gives the left child its share of bytes."""
    node_window = Window.partitionBy("shard")
    histogram = binned.groupBy("shard", "n_shards", "bin").agg(
        F.sum("size").alias("bytes")
    )
    shard_bytes = F.sum("bytes").over(node_window) / col("n_shards")
    preceding_bytes = F.sum("bytes").over(node_window.orderBy("bin")) - col("bytes")
    targets = {
        "due": shard_bytes * expr("n_shards div 2") - preceding_bytes,
        "slack": _SIZE_TOLERANCE * shard_bytes,
    }
    median_bins = (
        histogram.withColumns(targets)
        .where("due > 0 AND due <= bytes")
        .select("shard", "bin", *targets)
    )

    median_bin_rows = join_lookup(
        binned.select("shard", "bin", "size", *_SORT_COLUMNS),
        median_bins,
        ["shard", "bin"],
        "inner",
    )
    cumulative = running_totals(
        median_bin_rows, ["shard"], _SORT_COLUMNS, {"upto": col("size")}
    )
    # Each row gives two candidate split points, just before and just after it. `error` is the byte offset from the median.
    candidates = cumulative.selectExpr(
        "*", "posexplode(array(upto - size - due, upto - due)) AS (after, error)"
    )
    split_point = struct(
        "value", "text_crc32", "doc_id", (col("row") + col("after")).alias("row")
    )
    boundary_split = struct(F.abs("error").alias("cost"), split_point.alias("cut"))
    penalized_split = struct(
        (F.abs("error") + col("slack")).alias("cost"), split_point.alias("cut")
    )
    best_split = least(
        min_by(boundary_split, "error"),
        max_by(boundary_split, "error"),
        F.min(penalized_split),
    )
    best_per_text = candidates.groupBy("shard", "value", "text_crc32").agg(
        best_split.alias("best")
    )
    return best_per_text.groupBy("shard").agg(F.min("best")["cut"].alias("cut"))
