"""Exact rank correlations for groups of any size, computed without enumerating row pairs."""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit

from larkspur.functions.quoting import quote
from larkspur.operators.aggregation import aggregate
from larkspur.operators.sets import union_all
from larkspur.plans.groups import GroupsBySize
from larkspur.plans.lookup import join_null_safe
from larkspur.plans.matrices import ragged_to_numpy, to_arrow
from larkspur.plans.ordering import running_totals
from larkspur.plans.workspace import materialize
from larkspur.settings import GROUP_ROWS
from larkspur.stats.correlation import column_pairs, linear_association


def pair_association(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    distinct_on: Sequence[str] = (),
) -> DataFrame:
    """Compute `n`, sample `covariance`, `pearson`, `spearman` and `kendall` for each key and column pair.

    Spearman uses average ranks for ties, and Kendall is the tie-corrected tau-b. The correlations are null if
    either column is constant. If `distinct_on` is set, each key's rows are first deduplicated on those columns.
    """
    groups = GroupsBySize.split(df, keys).gathered()
    if distinct_on:
        groups = groups.map(lambda part: part.dropDuplicates([*keys, *distinct_on]))
    pairs = groups.map(lambda part: column_pairs(part, keys, columns))
    pair_keys = [*keys, "first_name", "second_name"]
    linear = pairs.map(lambda part: linear_association(part, pair_keys)).rows()
    linear = linear.selectExpr(
        *map(quote, pair_keys), "n", "covariance", "r AS pearson"
    )
    return join_null_safe(
        linear, _rank_correlations(pairs, pair_keys), pair_keys, "left"
    )


def _rank_correlations(pairs: GroupsBySize, keys: Sequence[str]) -> DataFrame:
    weight = {"w": "double(count(*))"}
    points = pairs.map(
        lambda part: aggregate(part.where("x IS NOT NULL"), [*keys, "x", "y"], weight)
    )
    sums = points.map(
        lambda small: _apply_per_group(small, keys, _rank_sums, _RANK_SUMS),
        lambda large: _distributed_rank_sums(large, keys),
    )
    stats = sums.rows().selectExpr(
        "*", "(n * n - x_squares) / 2 AS x_pairs", "(n * n - y_squares) / 2 AS y_pairs"
    )
    untied_pairs = "x_pairs + y_pairs - (n * n - point_squares) / 2"
    return stats.selectExpr(
        *map(quote, keys),
        "try_divide(rank_xy, sqrt(rank_xx * rank_yy)) AS spearman",
        f"try_divide({untied_pairs} - 2 * discordant, sqrt(x_pairs * y_pairs)) AS kendall",
    )


def count_discordant(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    """Sum w * w' over discordant pairs (x < x' and y > y'), using a merge sort with one NumPy sort per level."""
    order = np.lexsort((y, x))
    ranks = np.unique(y, return_inverse=True)[1][order]
    weights = w[order]
    indices, total = np.arange(len(x)), 0.0
    for level in range((len(x) - 1).bit_length()):
        merge_order = np.argsort(
            (indices >> (level + 1)) * len(x) + ranks, kind="stable"
        )
        previous_cumsum = np.cumsum(weights)[merge_order]
        ranks = ranks[merge_order]
        weights = weights[merge_order]
        # A point moves past exactly the points it forms an inversion with, so each inversion is counted twice.
        total += weights @ np.abs(np.cumsum(weights) - previous_cumsum) / 2
    return total


# `rank_*` are sums of products of centred ranks. `*_squares` are sums of squared tie group sizes.
_RANK_SUMS = (
    "n",
    "rank_xx",
    "rank_yy",
    "rank_xy",
    "x_squares",
    "y_squares",
    "point_squares",
    "discordant",
)


def _rank_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> list[float]:
    ranks, squares = [], []
    for values in (x, y):
        tie_ids = np.unique(values, return_inverse=True)[1]
        tie_sizes = np.bincount(tie_ids, w)
        ranks.append((np.cumsum(tie_sizes) - (tie_sizes + w.sum()) / 2)[tie_ids])
        squares.append(tie_sizes @ tie_sizes)
    products = [
        w @ (ranks[0] * ranks[0]),
        w @ (ranks[1] * ranks[1]),
        w @ (ranks[0] * ranks[1]),
    ]
    return [w.sum(), *products, *squares, w @ w, count_discordant(x, y, w)]


def _apply_per_group(
    points: DataFrame,
    keys: Sequence[str],
    func: Callable[..., list],
    names: Sequence[str],
) -> DataFrame:
    """Apply `func(x, y, w)` to each small group and return its results as the columns `names`."""

    @arrow_udf("array<double>")
    def compute_stats(x: pa.Array, y: pa.Array, w: pa.Array) -> pa.Array:
        return to_arrow(
            np.array([func(*group) for group in zip(*map(ragged_to_numpy, (x, y, w)))])
        )

    grouped = aggregate(points, keys, {"points": "collect_list(struct(x, y, w))"})
    results = grouped.withColumn(
        "result", compute_stats("points.x", "points.y", "points.w")
    )
    return results.selectExpr(
        *map(quote, keys), *(f"result[{i}] AS {name}" for i, name in enumerate(names))
    )


def _with_axis_positions(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each point's row number and cumulative weight along each axis."""
    for axis, other in ("xy", "yx"):
        points = running_totals(
            points,
            keys,
            [axis, other],
            {f"{axis}_place": lit(1), f"{axis}_upto": col("w")},
        )
    return materialize(points)


def _distributed_rank_sums(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `_RANK_SUMS` for groups that are too large for one task."""
    indexed = ranked = _with_axis_positions(points, keys)
    for axis in "xy":
        tie_totals = {f"{axis}_tied": F.sum("w"), f"{axis}_end": F.max(f"{axis}_upto")}
        ranked = (
            GroupsBySize.split(ranked, [*keys, axis]).with_totals(tie_totals).rows()
        )
        rank = expr(f"{axis}_end - ({axis}_tied + {axis}_upto_total) / 2")
        ranked = materialize(ranked.withColumn(f"{axis}_rank", rank))
    sums = {
        "n": "sum(w)",
        **{
            f"rank_{a}{b}": f"sum(w * {a}_rank * {b}_rank)"
            for a, b in ("xx", "yy", "xy")
        },
        "x_squares": "sum(w * x_tied)",
        "y_squares": "sum(w * y_tied)",
        "point_squares": "sum(w * w)",
    }
    return join_null_safe(
        aggregate(ranked, keys, sums),
        _count_discordant_distributed(indexed, keys),
        keys,
        "inner",
    )


def _count_discordant_distributed(indexed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count discordant pairs in large groups by range-partitioning each group into buckets along x and y.

    A discordant pair shares an x bucket, or else shares a y bucket, or else spans two grid cells that are
    themselves discordant. Each case is a smaller instance of the same problem and is split recursively if needed.
    """
    n_buckets = max(2, math.isqrt(GROUP_ROWS.of(indexed)))
    bucketed = indexed.selectExpr(
        "*",
        *(
            f"({axis}_place - 1) * {n_buckets} div {axis}_place_total AS {axis}_strip"
            for axis in "xy"
        ),
    )
    part_keys = [*keys, f"_part_{len(keys)}"]

    def select_part(part_id: str, x: str, y: str) -> DataFrame:
        columns = (
            f"{part_id} AS {part_keys[-1]}",
            f"double({x}) AS x",
            f"double({y}) AS y",
            "w",
        )
        return bucketed.selectExpr(*map(quote, keys), *columns)

    grid = aggregate(
        select_part("-1L", "x_strip", "y_strip"),
        [*part_keys, "x", "y"],
        {"w": "sum(w)"},
    )
    parts = union_all(
        [
            select_part("x_strip", "x", "y"),
            select_part(f"{n_buckets} + y_strip", "x_strip", "y"),
            grid,
        ]
    )
    counts = GroupsBySize.split(parts, part_keys).map(
        lambda small: _apply_per_group(
            small, part_keys, lambda *group: [count_discordant(*group)], ["discordant"]
        ),
        lambda large: _count_discordant_distributed(
            _with_axis_positions(large, part_keys), part_keys
        ),
    )
    return aggregate(counts.rows(), keys, {"discordant": "sum(discordant)"})
