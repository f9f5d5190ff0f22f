"""Univariate summary statistics per segment: central tendency, dispersion and shape."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    count,
    expr,
    inline,
    kurtosis,
    lit,
    skewness,
    struct,
    var_pop,
    when,
)

from larkspur.functions.arithmetic import is_finite
from larkspur.functions.moments import sample_kurtosis, sample_skewness
from larkspur.functions.quoting import named, quote
from larkspur.plans.lookup import join_null_safe
from larkspur.plans.quantiles import order_statistics
from larkspur.plans.workspace import materialize

CENTRE = ("n", "total", "minimum", "maximum", "mean", "median", "modal_value")
SPREAD = ("variance", "std", "cv")
SHAPE = ("skewness", "kurtosis")


def univariate_summary(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the `CENTRE`, `SPREAD` and `SHAPE` statistics of each group's finite values.

    The median and mode (smallest on ties) are exact. Variance and standard deviation use the population formulas,
    and `cv` is the standard deviation as a percentage of the absolute mean. Skewness and excess kurtosis are
    bias-corrected.
    """
    values = df.where(is_finite(column)).select(
        *map(quote, keys), named(column).cast("double").alias("value")
    )
    n = count("*")
    is_constant = F.min("value") == F.max("value")
    moments = values.groupBy(*map(quote, keys)).agg(
        n.alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        avg("value").alias("mean"),
        when(is_constant, 0.0).otherwise(var_pop("value")).alias("variance"),
        sample_skewness(n, skewness("value"), is_constant).alias("skewness"),
        sample_kurtosis(n, kurtosis("value"), is_constant).alias("kurtosis"),
    )
    summary = join_null_safe(moments, order_statistics(values, keys), keys, "inner")
    summary = summary.selectExpr(
        "*",
        "sqrt(variance) AS std",
        "abs(try_divide(100 * sqrt(variance), mean)) AS cv",
    )
    return summary.select(*map(quote, keys), *CENTRE, *SPREAD, *SHAPE)


def segment_report(
    df: DataFrame, column: str, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute `univariate_summary` per `dimension` and `segment` for several dimensions at once.

    Rows with a null segment are excluded from that dimension. `spread_pct` is a segment's size-weighted
    variability (n * std * cv) as a percentage of the maximum within its dimension.
    """
    segment_structs = [
        struct(lit(name).alias("dimension"), segment.cast("string").alias("segment"))
        for name, segment in dimensions.items()
    ]
    segmented = df.select(named(column), inline(array(*segment_structs))).where(
        "segment IS NOT NULL"
    )
    summary = materialize(
        univariate_summary(segmented, ["dimension", "segment"], column)
    )
    max_spreads = summary.groupBy("dimension").agg(expr("max(n * std * cv) AS widest"))
    spread_pct = expr("try_divide(100 * n * std * cv, widest) AS spread_pct")
    report = summary.join(broadcast(max_spreads), "dimension")
    return report.select("dimension", "segment", *CENTRE, *SPREAD, spread_pct, *SHAPE)
