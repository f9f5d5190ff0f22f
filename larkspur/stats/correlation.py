"""Linear correlation and regression between columns. Nulls are handled by pairwise deletion."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, lit, when

from larkspur.functions.bins import strength_label
from larkspur.functions.quoting import sql_array, literal, named, quote
from larkspur.functions.tails import correlation_p_value, probability
from larkspur.operators.aggregation import aggregate
from larkspur.plans.bounded import inline_table
from larkspur.plans.layout import cpu_bound_partition_count
from larkspur.plans.lookup import join_lookup
from larkspur.plans.matrices import (
    ragged_to_numpy,
    iter_batch_slices,
    to_arrow,
    to_numpy,
)
from larkspur.plans.workspace import materialize

ALL_ROWS = "(all)"

# A sum of squared deviations below this fraction of the sum of squares is treated as rounding error.
_VARIANCE_TOLERANCE = 1e-12
_STD_TOLERANCE = 1e-9


def column_pairs(
    df: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Explode each row into one row per column pair, with `first_name`, `second_name` and their values `x` and `y`.

    Both values are null if either is null.
    """

    def pair_struct_sql(first: str, second: str) -> str:
        x = f"double({quote(first)})"
        y = f"double({quote(second)})"
        names = f"{literal(first)} AS first_name, {literal(second)} AS second_name"
        return f"struct({names}, IF({y} IS NULL, NULL, {x}) AS x, IF({x} IS NULL, NULL, {y}) AS y)"

    pairs = ", ".join(
        pair_struct_sql(first, second) for first, second in combinations(columns, 2)
    )
    return df.selectExpr(*map(quote, id_columns), f"inline(array({pairs}))")


def linear_association(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `n`, sample `covariance`, Pearson's `r`, and the `slope` and `intercept` of `y` on `x` per group.

    The last three are null if either variable is constant.
    """
    has_variance = "min(x) < max(x) AND min(y) < max(y)"
    slope = "try_divide(covar_samp(x, y), var_samp(x))"
    aggregations = {
        "n": "count(x)",
        "covariance": "covar_samp(x, y)",
        "r": f"IF({has_variance}, try_divide(covar_samp(x, y), sqrt(var_samp(x) * var_samp(y))), NULL)",
        "slope": f"IF({has_variance}, {slope}, NULL)",
        "intercept": f"IF({has_variance}, avg(y) - avg(x) * {slope}, NULL)",
    }
    return aggregate(pairs, keys, aggregations)


def pairwise_regression(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Fit a linear regression to every column pair, overall (`segment` is `ALL_ROWS`) and for each value of `by`.

    The result includes r, r squared, the two-sided p-value and a strength label. These and the coefficients are
    null for fewer than three rows.
    """
    segments = array(lit(ALL_ROWS), *([named(by).cast("string")] if by else []))
    segmented = df.select(
        *map(quote, columns), explode(segments).alias("segment")
    ).where("segment IS NOT NULL")
    keys = ["first_name", "second_name", "segment"]
    fits = linear_association(
        column_pairs(segmented, ["segment"], columns), keys
    ).selectExpr(
        *keys,
        "n",
        *(
            f"IF(n >= 3, {name}, NULL) AS {name}"
            for name in ("slope", "intercept", "r")
        ),
    )
    return with_significance(fits).withColumn("strength", strength_label("r"))


def with_significance(correlations: DataFrame) -> DataFrame:
    """Add `r_squared` and the two-sided `p_value` to a DataFrame with `r` and `n`."""
    p_value = probability(correlation_p_value, "r", when(col("n") >= 3, col("n")))
    return correlations.withColumns(
        {"r_squared": col("r") * col("r"), "p_value": p_value}
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], least_variation: float = 0.0
) -> DataFrame:
    """Compute `n` and Pearson's `r` for every ordered pair of distinct columns. `r` is null if either is constant.

    If `least_variation` is set, a column is also treated as constant unless its standard deviation over the pair's
    rows exceeds that fraction of its maximum absolute value. All pairs are computed from four matrix products per
    batch, summed by matrix row on the executors, so neither the query plan nor the data collected to the driver
    grows with the number of pairs.
    """
    exploded = df.selectExpr(f"posexplode({sql_array(columns)})")
    column_stats = (
        exploded.groupBy("pos")
        .agg(avg("col"), F.max(F.abs("col")), F.count("*"))
        .dropna()
        .collect()
    )
    # Centre on the column means to avoid catastrophic cancellation in the sums of squares.
    means, std_thresholds = np.zeros((2, len(columns)))
    for index, mean, max_abs, _ in column_stats:
        means[index] = mean
        std_thresholds[index] = least_variation and max(
            least_variation * max_abs, _STD_TOLERANCE
        )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n, sums, squares, cross = np.zeros((4, len(means), len(means)))
        for values in (
            to_numpy(batch[0][chunk])
            for batch in batches
            for chunk in iter_batch_slices(len(batch), len(means))
        ):
            is_valid = np.isfinite(values)
            centred = np.where(is_valid, values - means, 0.0)
            mask = is_valid.astype(float)
            n += mask.T @ mask
            sums += centred.T @ mask
            squares += (centred**2).T @ mask
            cross += centred.T @ centred
        for first in range(len(means) - 1):
            upper_row = np.concatenate(
                [
                    m[first, first + 1 :]
                    for m in (n, sums, sums.T, squares, squares.T, cross)
                ]
            )
            yield pa.record_batch({"first": [first], "sums": to_arrow(upper_row[None])})

    def compute_correlations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(float)
        names = pa.array(columns, pa.string())
        for batch in batches:
            for first, sums in zip(
                batch["first"].to_pylist(), ragged_to_numpy(batch["sums"])
            ):
                totals[first] += sums
        for first, total in totals.items():
            (n,), sums, squares, (cross,) = np.split(total.reshape(6, -1), [1, 3, 5])
            pair = np.array([np.full(len(n), first), np.arange(first + 1, len(means))])
            with np.errstate(all="ignore"):
                sum_sq_dev = squares - sums**2 / n
                r = np.clip(
                    (cross - sums.prod(axis=0) / n) / np.sqrt(sum_sq_dev.prod(axis=0)),
                    -1,
                    1,
                )
            has_variance = (
                sum_sq_dev
                > np.maximum(
                    _VARIANCE_TOLERANCE * squares, n * std_thresholds[pair] ** 2
                )
            ).all(axis=0)
            for ordered_pair in (pair, pair[::-1]):
                arrays = [
                    *map(names.take, ordered_pair),
                    n.astype(np.int64),
                    pa.array(r, mask=~has_variance),
                ]
                yield pa.record_batch(
                    arrays, names=["first_name", "second_name", "n", "r"]
                )

    # The all-null row contributes to no pair, but ensures that an empty input still produces a matrix.
    vectors = df.selectExpr(sql_array(columns))
    null_row = inline_table(
        df.sparkSession, [([None] * len(columns),)], "vector array<double>"
    )
    # A task's partial sums are as large as a few input rows per column, so give it at least that many rows.
    n_rows = max((count for *_, count in column_stats), default=0)
    vectors = vectors.union(null_row).coalesce(
        min(cpu_bound_partition_count(df), 1 + n_rows // (1 + 2 * len(columns)))
    )
    sums = vectors.mapInArrow(compute_partial_sums, "first long, sums array<double>")
    return sums.repartition("first").mapInArrow(
        compute_correlations, "first_name string, second_name string, n long, r double"
    )


def strong_correlations(
    matrix: DataFrame, threshold: float, squared: bool = True
) -> DataFrame:
    """Return pairs with at least three rows whose r squared (or absolute r) meets the threshold at six decimals."""
    strength = F.round(expr("r * r" if squared else "abs(r)"), 6)
    return with_significance(matrix.where((col("n") >= 3) & (strength >= threshold)))


def list_redundant_pairs(strong_pairs: DataFrame) -> DataFrame:
    """Deduplicate `strong_correlations` to one row per unordered pair.

    `dropped_name` is the column with more strong correlations, or the first column on ties.
    """
    strong_pairs = materialize(strong_pairs)
    degrees = materialize(
        aggregate(strong_pairs, ["first_name"], {"first_partners": "count(*)"})
    )
    pairs = join_lookup(
        strong_pairs.where("first_name < second_name"), degrees, ["first_name"]
    )
    pairs = join_lookup(
        pairs, degrees.toDF("second_name", "second_partners"), ["second_name"]
    )
    dropped_name = (
        "IF(second_partners > first_partners, second_name, first_name) AS dropped_name"
    )
    return pairs.selectExpr(*strong_pairs.columns, dropped_name)


def mark_redundant(matrix: DataFrame, min_r_squared: float) -> DataFrame:
    """Flag columns to drop in a `correlation_matrix` so that no two remaining columns are strongly correlated.

    `partners` flags strongly correlated pairs and `n_partners` counts them for the first column. With columns sorted
    by descending count, then name, `first_dropped` is true for any column strongly correlated with a later one.
    """
    pairs = materialize(matrix).withColumn(
        "partners", expr(f"coalesce(r * r >= {literal(min_r_squared)}, false)")
    )
    degrees = aggregate(
        pairs, ["first_name"], {"n_partners": "int(count_if(partners))"}
    )
    edges = (
        pairs.where("partners")
        .join(degrees, "first_name")
        .join(degrees.toDF("second_name", "rival"), "second_name")
    )
    forward_edges = edges.where(
        "rival < n_partners OR (rival = n_partners AND second_name > first_name)"
    )
    dropped = forward_edges.select(
        "first_name", lit(True).alias("first_dropped")
    ).distinct()
    return (
        pairs.join(degrees, "first_name")
        .join(dropped, "first_name", "left")
        .fillna(False, ["first_dropped"])
    )


def prune_correlated(
    df: DataFrame, columns: Sequence[str], min_r_squared: float = 0.5
) -> DataFrame:
    """Drop the columns flagged by `mark_redundant`."""
    flagged = mark_redundant(correlation_matrix(df, columns), min_r_squared)
    return df.drop(
        *(
            name
            for (name,) in flagged.where("first_dropped")
            .select("first_name")
            .distinct()
            .collect()
        )
    )
