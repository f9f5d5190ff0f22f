"""Exact-size samples, dataset splits and cross-validation folds.

Randomness comes from a hash of the seed and the `ids` columns, which must uniquely identify each row. Results are
therefore deterministic for a given seed, regardless of input order or partitioning.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larkspur.functions.hashing import random_int, random_uniform
from larkspur.functions.quoting import literal, named, quote
from larkspur.operators.sets import union_all
from larkspur.plans.layout import cpu_bound_partition_count
from larkspur.plans.ordering import Order, number_rows, shuffled_order


def fraction_of_count_sql(
    count_sql: str, fraction: float, rounding: str = "down"
) -> str:
    """Build SQL for a fraction of a count, rounded 'down' or 'up'. Integer arithmetic avoids floating-point error."""
    ratio = Fraction(fraction).limit_denominator(1_000_000)
    rounding_offset = {"down": 0, "up": ratio.denominator - 1}[rounding]
    return f"((bigint({count_sql}) * {ratio.numerator} + {rounding_offset}) div {ratio.denominator})"


def sample_rows(
    df: DataFrame,
    ids: Sequence[str],
    size: int | None = None,
    fraction: float | None = None,
    with_replacement: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Uniformly sample `size` rows, or a `fraction` of rows rounded down, and number them from 1 in `draw`."""
    if (size is None) == (fraction is None):
        raise ValueError("give either a size or a fraction")
    n_rows = df.count()
    if size is None:
        size = math.floor(n_rows * Fraction(fraction).limit_denominator(1_000_000))
    columns = ["draw", *map(quote, df.columns)]
    if with_replacement and n_rows:
        draws_df = df.sparkSession.range(
            1, size + 1, numPartitions=cpu_bound_partition_count(df)
        ).toDF("draw")
        indices_df = draws_df.withColumn("_place", random_int(n_rows, seed, "draw") + 1)
        return indices_df.join(
            number_rows(df, [], shuffled_order(seed, ids), "_place"), "_place"
        ).select(*columns)

    # Prefilter with a safety margin to avoid a full sort. Fall back to sorting all rows if too few remain.
    threshold = (size + 8 * math.sqrt(size) + 64) / max(n_rows, 1)
    subset_df = df.where(random_uniform(seed, *ids) < threshold)
    if threshold > 0.5 or subset_df.count() < size:
        subset_df = df
    return (
        number_rows(subset_df, [], shuffled_order(seed, ids), "draw")
        .where(col("draw") <= size)
        .select(*columns)
    )


def balanced_sample(
    df: DataFrame, label: str, classes: Sequence[object], order: Order, size: int
) -> DataFrame:
    """Return the first `size` rows of each class in `classes`, or all of its rows if it has fewer."""
    return union_all(
        df.where(named(label) == value).orderBy(*order).limit(size) for value in classes
    )


def split_rows(
    df: DataFrame,
    ids: Sequence[str],
    fractions: Mapping[str, float],
    stratify: Sequence[str] = (),
    n_folds: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each row to a split in `role`. Splits are sized by `fractions`, rounded down; the rest is 'train'.

    With `stratify`, the fractions apply within each class; `class_size` is the size of the row's class. With
    `n_folds`, training rows also get a 0-based `fold`, and fold sizes differ by at most one.
    """
    if sum(fractions.values()) > 1 or any(
        fraction < 0 for fraction in fractions.values()
    ):
        raise ValueError("shares must be non-negative and add up to at most 1")
    cutoff, cases = "0", []
    for role, fraction in fractions.items():
        cutoff = f"{cutoff} + {fraction_of_count_sql('_place_total', fraction)}"
        cases.append(f"IF(_place <= {cutoff}, {literal(role)}, NULL)")
    split_exprs = [
        "_place_total AS class_size",
        f"coalesce({', '.join([*cases, literal('train')])}) AS role",
    ]
    if n_folds is not None:
        split_exprs.append(
            f"IF(_place > {cutoff}, int((_place - 1 - ({cutoff})) % {n_folds}), NULL) AS fold"
        )
    numbered_df = number_rows(df, stratify, shuffled_order(seed, ids), "_place")
    return numbered_df.selectExpr(*map(quote, df.columns), *split_exprs)


def assign_folds(
    df: DataFrame,
    ids: Sequence[str],
    n_folds: int = 5,
    stratify: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Randomly assign each row a 0-based `fold`. Fold sizes differ by at most one per class."""
    return split_rows(df, ids, {}, stratify, n_folds, seed).drop("class_size", "role")
