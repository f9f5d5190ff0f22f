"""Derived columns and row-wise statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_min, col, expr

from larkspur.functions.moments import sample_kurtosis
from larkspur.functions.quoting import sql_array, quote

ROW_STATISTICS = (
    "count",
    "sum",
    "min",
    "max",
    "mean",
    "median",
    "var",
    "std",
    "kurtosis",
)


def derive(rows: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns, in a single projection."""
    names = dict.fromkeys([*rows.columns, *formulas])
    return rows.selectExpr(
        *(f"{formulas[n]} AS {quote(n)}" if n in formulas else quote(n) for n in names)
    )


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across `columns` in each row."""
    return expr(_balanced_sum_sql([f"int({quote(name)} IS NULL)" for name in columns]))


def row_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    prefix: str,
    statistics: Sequence[str] = ROW_STATISTICS,
) -> DataFrame:
    """Add `PREFIX_STATISTIC` columns computed over each row's non-null values in `columns`.

    The sum is 0 if there are no values. `var` is the population variance, `std` the sample standard deviation and
    `kurtosis` the bias-corrected excess kurtosis.
    """

    def build_sum_sql(term: str) -> str:
        return f"aggregate(_values, 0D, (total, x) -> total + {term})"

    projections = (
        {"_values": f"sort_array(array_compact({sql_array(columns)}))"},
        {"_n": "size(_values)", "_sum": build_sum_sql("x")},
        {"_mean": "try_divide(_sum, _n)"},
        {
            "_m2": build_sum_sql("pow(x - _mean, 2)"),
            "_m4": build_sum_sql("pow(pow(x - _mean, 2), 2)"),
        },
    )
    is_constant = expr("array_min(_values) = array_max(_values)")
    stat_exprs = {
        "count": col("_n"),
        "sum": col("_sum"),
        "min": array_min("_values"),
        "max": array_max("_values"),
        "mean": col("_mean"),
        "median": expr(
            "(get(_values, int((_n - 1) div 2)) + get(_values, int(_n div 2))) / 2"
        ),
        "var": expr("try_divide(_m2, _n)"),
        "std": expr("IF(_n > 1, sqrt(try_divide(_m2, _n - 1)), NULL)"),
        "kurtosis": sample_kurtosis(
            col("_n"), expr("try_divide(_n * _m4, _m2 * _m2) - 3"), is_constant
        ),
    }
    moments_df = reduce(derive, projections, rows)
    stats_df = moments_df.withColumns(
        {f"{prefix}_{statistic}": stat_exprs[statistic] for statistic in statistics}
    )
    return stats_df.drop(*(name for projection in projections for name in projection))


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree; chaining thousands of terms would overflow the planner's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:middle])} + {_balanced_sum_sql(terms[middle:])})"
    )
