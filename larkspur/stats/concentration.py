"""Inequality measures: the Lorenz curve and Gini index. Only positive amounts are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from larkspur.functions.quoting import named
from larkspur.operators.aggregation import aggregate
from larkspur.plans.layout import repeat_rows
from larkspur.plans.ordering import running_totals
from larkspur.plans.quantiles import value_distribution


def lorenz_curve(df: DataFrame, column: str) -> DataFrame:
    """Compute the Lorenz curve: the origin at `place` 0, then one point per amount in ascending order.

    `row_share` is the cumulative share of rows and `amount_share` is the cumulative share of the total amount.
    Only distinct amounts are sorted; ties are expanded into individual points afterwards.
    """
    counts = (
        df.where(named(column) > 0)
        .groupBy(named(column).cast("double").alias("amount"))
        .count()
    )
    cumulative_df = running_totals(
        counts, [], ["amount"], {"upto": col("count"), "held": expr("amount * count")}
    )
    # Repeat the smallest amount one extra time to generate the origin.
    points = repeat_rows(
        cumulative_df.selectExpr("*", "count + int(upto = count) AS points"), "points"
    )
    return points.selectExpr("*", "upto - points + copy AS place").selectExpr(
        "place",
        "IF(place > 0, amount, NULL) AS amount",
        "place / upto_total AS row_share",
        # Clamp the share so that rounding error cannot push the curve above the diagonal.
        "least((held - amount * (upto - place)) / held_total, place / upto_total) AS amount_share",
    )


def gini(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute `n`, `total` and the exact `gini` index (twice the area between Lorenz curve and diagonal) per group."""
    distribution = value_distribution(df.where(named(column) > 0), keys, column)
    # Each amount contributes to its own Lorenz point and all later ones.
    lorenz_sum = (
        "sum(double(value) * frequency * (upto_total - upto + (frequency + 1) / 2))"
    )
    n = "sum(frequency)"
    total = "sum(double(value) * frequency)"
    gini_index = f"1 - 2 * ({lorenz_sum} / {total} - 0.5) / {n}"
    return aggregate(distribution, keys, {"n": n, "total": total, "gini": gini_index})
