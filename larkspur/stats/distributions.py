"""Histograms, box plots and density curves. Inputs are in long format, with a numeric column and grouping keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from larkspur.functions.arithmetic import is_finite
from larkspur.functions.quoting import literal, named, quote
from larkspur.operators.aggregation import aggregate
from larkspur.operators.rowwise import derive
from larkspur.plans.layout import cpu_bound_partition_count
from larkspur.plans.lookup import join_lookup, join_null_safe
from larkspur.plans.quantiles import order_statistics, quantile, value_distribution

# Prevents rounding error from putting a value on the wrong side of a bin edge or outlier fence.
_BIN_EDGE_TOLERANCE = 1e-9


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    bins: int | None = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the non-empty bins for each key, with a zero-based `bin`, `bin_low`, `bin_high` and the count `n`.

    Equal-width bins span each key's range and are shared by its `by` subgroups. With `bins=None`, the bin count is
    the larger of the Sturges and Freedman-Diaconis estimates.
    """
    values = _finite_values(df, [*keys, *by], column)
    ranges = aggregate(
        values,
        keys,
        {"low": "min(value)", "span": "max(value) - min(value)", "size": "count(*)"},
    )
    if bins is None:
        auto_bins = (
            "greatest(log2(size) + 1, try_divide(span * cbrt(size), 2 * (q3 - q1)))"
        )
        ranges = join_null_safe(ranges, order_statistics(values, keys), keys, "inner")
    ranges = ranges.selectExpr(
        *map(quote, keys),
        "low",
        "span",
        f"ceil({auto_bins if bins is None else bins}) AS bins",
    )
    bin_index = f"floor(try_divide(bins * (value - low), span) + {literal(_BIN_EDGE_TOLERANCE)})"
    binned = derive(
        join_lookup(values, ranges, keys),
        {"bin": f"int(least(bins - 1, coalesce({bin_index}, 0)))"},
    )
    edges = {
        "bin_low": "min(low + span * bin / bins)",
        "bin_high": "min(low + span * (bin + 1) / bins)",
    }
    return aggregate(binned, [*keys, *by, "bin"], {**edges, "n": "count(*)"})


def box_summary(
    df: DataFrame, keys: Sequence[str], column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute `n`, `mean`, exact quartiles, whiskers, and low and high outlier counts per group.

    The whiskers are the most extreme values within `iqr_multiplier` interquartile ranges of the box.
    """
    distribution = value_distribution(_finite_values(df, keys, column), keys)
    quartiles = distribution.groupBy(*map(quote, keys)).agg(
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    )
    fence_offset = (
        f"({literal(iqr_multiplier)} * (q3 - q1) + {literal(_BIN_EDGE_TOLERANCE)})"
    )
    outlier_flags = {
        "below": f"value < q1 - {fence_offset}",
        "above": f"value > q3 + {fence_offset}",
    }
    aggregations = {
        "n": "sum(frequency)",
        "mean": "sum(value * frequency) / sum(frequency)",
        "q1": "min(q1)",
        "median": "min(median)",
        "q3": "min(q3)",
        "whisker_low": "min(value) FILTER (WHERE NOT below)",
        "whisker_high": "max(value) FILTER (WHERE NOT above)",
        "n_below": "sum(IF(below, frequency, 0))",
        "n_above": "sum(IF(above, frequency, 0))",
    }
    return aggregate(
        derive(join_lookup(distribution, quartiles, keys), outlier_flags),
        keys,
        aggregations,
    )


def kernel_density(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate of one or two columns on a grid of `points` per axis.

    The first axis has `x_index`, `x` and `x_bandwidth`, and the second has the same for `y`. Bandwidths follow
    Scott's rule, a bivariate kernel uses the columns' correlation, and the grid extends three bandwidths beyond
    the data. Every value contributes to every grid point. Groups with zero variance produce no rows.
    """
    if len(columns) not in (1, 2):
        raise ValueError("a density has one or two columns")
    axes = ["x", "y"][: len(columns)]
    values = df.select(
        *map(quote, keys),
        *(named(c).cast("double").alias(f"{a}_value") for a, c in zip(axes, columns)),
    )
    for axis in axes:
        values = values.where(is_finite(f"{axis}_value"))

    counts = aggregate(values, values.columns, {"weight": "count(*)"})
    terms = join_lookup(
        counts.repartition(cpu_bound_partition_count(df)),
        _kernel_parameters(values, keys, axes),
        keys,
        "inner",
    )
    for axis in axes:
        terms = terms.withColumn(
            f"{axis}_index", expr(f"explode(sequence(0, {points - 1}))")
        )
        width = f"{axis}_high - {axis}_low + 6 * {axis}_bandwidth"
        terms = derive(
            terms,
            {
                axis: f"{axis}_low - 3 * {axis}_bandwidth + ({width}) * {axis}_index / {points - 1}"
            },
        )
        terms = derive(
            terms, {f"{axis}_z": f"({axis} - {axis}_value) / {axis}_bandwidth"}
        )

    exponent = "x_z * x_z"
    normalizer = f"x_bandwidth * {literal(math.sqrt(2 * math.pi))}"
    if len(axes) == 2:
        exponent = "(x_z * x_z - 2 * tilt * x_z * y_z + y_z * y_z) / (1 - tilt * tilt)"
        normalizer = "2 * pi() * x_bandwidth * y_bandwidth * sqrt(1 - tilt * tilt)"
    passthrough = {
        name: f"min({name})"
        for name in ["n", *(f"{axis}_bandwidth" for axis in axes), *axes]
    }
    density = f"sum(weight * exp(-({exponent}) / 2)) / min(n * {normalizer})"
    return aggregate(
        terms,
        [*keys, *(f"{axis}_index" for axis in axes)],
        {**passthrough, "density": density},
    )


def _kernel_parameters(
    values: DataFrame, keys: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    aggregations = {"n": "count(*)", "tilt": "0D"}
    if len(axes) == 2:
        aggregations["tilt"] = (
            "try_divide(covar_samp(x_value, y_value), stddev_samp(x_value) * stddev_samp(y_value))"
        )
    for axis in axes:
        aggregations[f"{axis}_low"] = f"min({axis}_value)"
        aggregations[f"{axis}_high"] = f"max({axis}_value)"
        aggregations[f"{axis}_bandwidth"] = (
            f"stddev_samp({axis}_value) * pow(count(*), -1D / {len(axes) + 4})"
        )
    has_variance = " AND ".join(f"{axis}_low < {axis}_high" for axis in axes)
    return aggregate(values, keys, aggregations).where(
        f"{has_variance} AND abs(tilt) < 1 - 1e-12"
    )


def _finite_values(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    return df.where(is_finite(column)).select(
        *map(quote, keys), named(column).cast("double").alias("value")
    )
