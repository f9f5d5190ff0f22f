"""Per-group minimum covariance determinant (MCD) estimation, using only DataFrame functions.

A group's estimate is the mean and covariance of the fixed-size subset of its rows whose covariance has the smallest
determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999), starting from the coordinate-wise
medians: keep the rows nearest to the current estimate, then refit on them. Ridge regularization keeps the covariance
invertible when most rows share a value in some coordinate (Boudt et al., 2020).

Each step is one aggregation that sums moments map-side per group and narrow distance bin; a window over the bins then
selects the nearest rows. A group's rows are never sorted or collected, and the estimates stay in a DataFrame.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    rint,
)

from larkspur.operators.aggregation import aggregate
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize

ESTIMATE_COLUMNS = ("center", "whitener", "log_determinant")

# Coordinates are summed as integer multiples of this step, so the sums do not depend on row order.
_QUANTISATION_STEP = 2.0**-10
_BANDS_PER_LOG_DISTANCE = 32
_NORMAL_IQR = 1.349


def fit_mcd(
    df: DataFrame,
    keys: Sequence[str],
    ridge: Sequence[float],
    support_fraction: float = 0.6,
    max_steps: int = 8,
    tolerance: float = 0.02,
) -> DataFrame:
    """Fit an MCD estimate to the `vector` column per group. Return the group keys, `n_rows` and `ESTIMATE_COLUMNS`.

    `ridge` is the minimum standard deviation per coordinate and `support_fraction` the fraction of rows to fit on.
    Iteration stops early once no group's log determinant decreases by more than `tolerance`.
    """
    estimates = materialize(_initial_estimate_from_quartiles(df, keys, ridge))
    for step in range(max_steps):
        with_estimates = join_lookup(df, estimates, keys).drop("n_rows", "previous")
        estimates = materialize(
            _run_concentration_step(with_estimates, keys, ridge, support_fraction)
        )
        if (
            step
            and estimates.where(
                col("previous") - col("log_determinant") > tolerance
            ).isEmpty()
        ):
            break
    return estimates.select(*keys, "n_rows", *ESTIMATE_COLUMNS)


def squared_mahalanobis_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `vector` from the estimate in the same row."""
    whitened = (
        " + ".join(
            f"whitener[{i * (i + 1) // 2 + j}] * (vector[{j}] - center[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _initial_estimate_from_quartiles(
    df: DataFrame, keys: Sequence[str], ridge: Sequence[float]
) -> DataFrame:
    """Build an initial estimate from medians and interquartile ranges, using histograms with bin widths of `ridge`."""
    axes = range(len(ridge))
    rounded = array(*(rint(col("vector")[i] / ridge[i]) * ridge[i] for i in axes))
    histograms = (
        df.select(*keys, posexplode(rounded).alias("axis", "bin"))
        .groupBy(*keys, "axis", "bin")
        .count()
    )
    axis_window = Window.partitionBy(*keys, "axis")
    cdf = F.sum("count").over(axis_window.orderBy("bin")) / F.sum("count").over(
        axis_window
    )

    def quantile_sql(axis: int, probability: float) -> str:
        return f"min(bin) FILTER (WHERE axis = {axis} AND reached >= {probability})"

    moments = {
        "n_rows": "sum(count) FILTER (WHERE axis = 0)",
        **{f"mean_{i}": quantile_sql(i, 0.5) for i in axes},
    }
    for j, i in combinations_with_replacement(axes, 2):
        robust_std = (
            f"({quantile_sql(i, 0.75)} - {quantile_sql(i, 0.25)}) / {_NORMAL_IQR}D"
        )
        moments[f"cov_{i}_{j}"] = f"pow({robust_std}, 2)" if i == j else "0D"
    return _factorize_covariance(
        aggregate(histograms.withColumn("reached", cdf), keys, moments),
        [*keys, "n_rows"],
        ridge,
    )


def _run_concentration_step(
    df: DataFrame, keys: Sequence[str], ridge: Sequence[float], support_fraction: float
) -> DataFrame:
    axes = range(len(ridge))
    pairs = [(i, j) for j, i in combinations_with_replacement(axes, 2)]
    quantised = [rint(col("vector")[i] / _QUANTISATION_STEP) for i in axes]
    sum_terms = {f"sum_{i}": quantised[i] for i in axes} | {
        f"sum_{i}_{j}": quantised[i] * quantised[j] for i, j in pairs
    }
    distance_bin = floor(
        _BANDS_PER_LOG_DISTANCE * log1p(squared_mahalanobis_distance(len(ridge)))
    )
    bin_sums = df.groupBy(
        *keys, col("log_determinant").alias("previous"), distance_bin.alias("band")
    ).agg(
        count("*").alias("n"),
        *(F.sum(term).alias(name) for name, term in sum_terms.items()),
    )

    # The bin that straddles the support cutoff gets a fractional weight.
    group_window = Window.partitionBy(*keys)
    remaining_support = support_fraction * F.sum("n").over(group_window) - (
        F.sum("n").over(group_window.orderBy("band")) - col("n")
    )
    weighted = bin_sums.withColumn(
        "share", greatest(least(remaining_support / col("n"), lit(1.0)), lit(0.0))
    )
    averages = (
        (F.sum(col("share") * col(name)) / (support_fraction * F.sum("n"))).alias(name)
        for name in sum_terms
    )
    support_stats = weighted.groupBy(*keys, "previous").agg(
        F.sum("n").alias("n_rows"), *averages
    )

    scale = _QUANTISATION_STEP**2 * _consistency_factor(len(ridge), support_fraction)
    moments = {f"mean_{i}": f"sum_{i} * {_QUANTISATION_STEP}D" for i in axes}
    moments |= {
        f"cov_{i}_{j}": f"(sum_{i}_{j} - sum_{i} * sum_{j}) * {scale}D"
        for i, j in pairs
    }
    return _factorize_covariance(
        _with_sql_columns(support_stats, moments), [*keys, "n_rows", "previous"], ridge
    )


def _factorize_covariance(
    moments: DataFrame, passthrough_columns: Sequence[str], ridge: Sequence[float]
) -> DataFrame:
    """Compute `ESTIMATE_COLUMNS` from means and covariances. `whitener` is the inverse Cholesky factor, packed by row.

    Gaussian elimination on the covariance, augmented with an identity matrix, leaves the pivots in the covariance and
    turns the identity into the inverse of the unit triangular factor.
    """
    axes = range(len(ridge))
    lower_triangle = [(i, j) for i in axes for j in range(i + 1)]
    regularized_diagonal = {
        f"cov_{i}_{i}": f"cov_{i}_{i} + {ridge[i] ** 2}D" for i in axes
    }
    moments = _with_sql_columns(
        moments,
        regularized_diagonal
        | {f"inverse_{i}_{j}": f"{int(i == j)}D" for i, j in lower_triangle},
    )
    for k in axes[:-1]:
        updates = {}
        for i, j in lower_triangle:
            if j > k:
                updates[f"cov_{i}_{j}"] = (
                    f"cov_{i}_{j} - cov_{i}_{k} / cov_{k}_{k} * cov_{j}_{k}"
                )
            elif i > k:
                updates[f"inverse_{i}_{j}"] = (
                    f"inverse_{i}_{j} - cov_{i}_{k} / cov_{k}_{k} * inverse_{k}_{j}"
                )
        moments = _with_sql_columns(moments, updates)
    center = ", ".join(f"mean_{i}" for i in axes)
    whitener = ", ".join(
        f"inverse_{i}_{j} / sqrt(cov_{i}_{i})" for i, j in lower_triangle
    )
    log_determinant = " + ".join(f"ln(cov_{i}_{i})" for i in axes)
    return moments.selectExpr(
        *passthrough_columns,
        f"array({center}) AS center",
        f"array({whitener}) AS whitener",
        f"{log_determinant} AS log_determinant",
    )


def _with_sql_columns(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    passthrough_columns = (name for name in df.columns if name not in expressions)
    return df.selectExpr(
        *passthrough_columns,
        *(f"{expr} AS {name}" for name, expr in expressions.items()),
    )


def _consistency_factor(n_dims: int, support_fraction: float) -> float:
    """Return the factor by which the central `support_fraction` of a normal distribution underestimates its covariance.

    Uses the Wilson-Hilferty approximation, which treats the cube root of a scaled chi-square variable as normal.
    """

    def wilson_hilferty(dof: int) -> NormalDist:
        return NormalDist(1 - 2 / (9 * dof), (2 / (9 * dof)) ** 0.5)

    if support_fraction >= 1:
        return 1.0
    chi2_quantile = n_dims * wilson_hilferty(n_dims).inv_cdf(support_fraction) ** 3
    return support_fraction / wilson_hilferty(n_dims + 2).cdf(
        (chi2_quantile / (n_dims + 2)) ** (1 / 3)
    )
