"""Measures of association between a categorical column and a numeric or categorical column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from larkspur.functions.bins import strength_label
from larkspur.functions.quoting import named, quote
from larkspur.functions.tails import chi_square_tail, probability
from larkspur.operators.aggregation import aggregate
from larkspur.operators.reshape import unpivot
from larkspur.operators.rowwise import derive
from larkspur.plans.bounded import collect_bounded, inline_table
from larkspur.plans.quantiles import melt
from larkspur.plans.workspace import materialize
from larkspur.settings import CATEGORIES


def eta_squared(
    df: DataFrame, factors: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the proportion of each column's variance explained by each factor.

    Returns one row per `factor`, `column_name` and `category`, with its `n` and `category_mean`, the factor-column
    pair's `eta_squared` and `strength`, and the factor's `mean_eta_squared`. Rows with a null category contribute
    only to the total variance.
    """
    by_factor = melt(df, columns, factors, "string").withColumnsRenamed(
        {"column_name": "factor", "value": "category"}
    )
    long_df = unpivot(by_factor, ["factor", "category"], columns)
    keys = ["factor", "column_name"]
    moments = {
        "n": "count(*)",
        "category_mean": "avg(value)",
        "scatter": "count(*) * var_pop(value)",
    }
    category_stats = materialize(
        aggregate(
            long_df,
            [*keys, "category"],
            {**moments, "low": "min(value)", "high": "max(value)"},
        )
    )

    # Both broadcast tables have one row per factor and column.
    overall_means = aggregate(
        category_stats, keys, {"overall_mean": "sum(n * category_mean) / sum(n)"}
    )
    ss_between = "n * pow(category_mean - overall_mean, 2)"
    explained_ratio = f"try_divide(sum({ss_between}) FILTER (WHERE category IS NOT NULL), sum({ss_between} + scatter))"
    effect_sizes = aggregate(
        category_stats.join(broadcast(overall_means), keys),
        keys,
        {"eta_squared": f"IF(min(low) < max(high), {explained_ratio}, NULL)"},
    ).withColumns(
        {
            "strength": strength_label("eta_squared"),
            "mean_eta_squared": avg("eta_squared").over(Window.partitionBy("factor")),
        }
    )
    categories = category_stats.where("category IS NOT NULL").select(
        *keys, "category", "n", "category_mean"
    )
    return categories.join(broadcast(effect_sizes), keys)


def chi_square(
    df: DataFrame, columns: Sequence[str], label: str, significance: float = 0.05
) -> DataFrame:
    """Cross-tabulate each column against the label and run a chi-square test of independence.

    Returns one row per `column_name`, `category` and class, including empty cells, with the `observed` and `expected`
    counts, the marginal totals and the cell's share of the statistic. The test's `dof`, `statistic`, `p_value` and
    `dependent` flag are repeated on each of a column's rows. Yates' correction is applied to 2x2 tables.
    """
    cells = materialize(_contingency_cells(df, columns, label))
    cell_contribution = "pow(observed - expected, 2) / expected"
    test_aggs = {
        "dof": "(count(*) div max(n_classes) - 1) * (max(n_classes) - 1)",
        "plain": f"sum({cell_contribution})",
        "corrected": "sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)",
    }
    tests = derive(
        aggregate(cells, ["column_name"], test_aggs),
        {"statistic": "IF(dof = 1, corrected, plain)"},
    )
    tests = tests.withColumn(
        "p_value", F.round(probability(chi_square_tail, "statistic", "dof"), 6)
    )
    return cells.join(broadcast(tests), "column_name").selectExpr(
        *(quote(name) for name in cells.columns if name != "n_classes"),
        f"try_divide({cell_contribution}, plain) AS cell_share",
        "dof",
        "statistic",
        "p_value",
        f"p_value < {significance}D AS dependent",
    )


def _contingency_cells(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Build all contingency table cells. Categories are unbounded; label classes are limited by `CATEGORIES`."""
    labelled_df = df.withColumn("_class", named(label)).where("_class IS NOT NULL")
    long_df = unpivot(labelled_df, ["_class"], columns, "string").withColumnRenamed(
        "value", "category"
    )
    counts = materialize(
        aggregate(long_df, ["column_name", "category", "_class"], {"n": "count(*)"})
    )
    class_totals = aggregate(
        counts, ["column_name", "_class"], {"class_total": "sum(n)"}
    )
    bounded_totals = inline_table(
        df.sparkSession,
        collect_bounded(class_totals, CATEGORIES.of(df), "classes"),
        class_totals.schema,
    )
    classes = aggregate(
        bounded_totals,
        ["column_name"],
        {
            "classes": "collect_list(struct(_class, class_total))",
            "grand_total": "sum(class_total)",
        },
    )
    categories = aggregate(
        counts,
        ["column_name", "category"],
        {
            "seen": "map_from_entries(collect_list(struct(_class, n)))",
            "category_total": "sum(n)",
        },
    )
    return (
        categories.join(broadcast(classes), "column_name")
        .selectExpr("*", "inline(classes)")
        .selectExpr(
            "column_name",
            "category",
            f"_class AS {quote(label)}",
            "coalesce(seen[_class], 0) AS observed",
            "category_total",
            f"class_total AS {quote(label + '_total')}",
            "grand_total",
            "double(category_total) * class_total / grand_total AS expected",
            "size(classes) AS n_classes",
        )
    )
