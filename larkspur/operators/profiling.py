"""Data profiling: table size, missing values and per-column summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from larkspur.functions.arithmetic import exact_percentage
from larkspur.functions.quoting import literal, quote
from larkspur.operators.aggregation import aggregate
from larkspur.operators.columns import columns_of_type
from larkspur.operators.reshape import unpivot
from larkspur.operators.rowwise import null_count
from larkspur.operators.sets import union_all
from larkspur.plans.bounded import inline_table
from larkspur.plans.quantiles import order_statistics

WHOLE_TABLE = "*"

_SUMMARY_COLUMNS = (
    "n",
    "n_distinct",
    "mean",
    "std",
    "minimum",
    "q1",
    "median",
    "q3",
    "maximum",
)


def null_profile(
    df: DataFrame, min_missing_pct: float = 0.0, only_incomplete: bool = False
) -> DataFrame:
    """Compute null counts and percentages for each column in a single scan.

    `place` ranks columns by descending null count, then by name. The `WHOLE_TABLE` row, at place 0, covers all
    cells. Columns below `min_missing_pct` are omitted, as are columns without nulls if `only_incomplete` is set.
    """
    count_exprs = ", ".join(
        f"struct(count({quote(name)}) AS filled, {literal(name)} AS name)"
        for name in df.columns
    )
    totals = df.agg(
        count("*").alias("n_rows"),
        count_if(null_count(df.columns) > 0).alias("n_incomplete_rows"),
        expr(f"array_sort(array({count_exprs})) AS columns"),
    )
    total_expr = f"struct(aggregate(columns.filled, 0L, (a, b) -> a + b) AS filled, '{WHOLE_TABLE}' AS name)"
    counts = totals.selectExpr(
        "*", f"posexplode(array_prepend(columns, {total_expr})) AS (place, entry)"
    ).selectExpr(
        "entry.name AS column_name",
        f"n_rows * IF(place = 0, {len(df.columns)}, 1) - entry.filled AS n_missing",
        "entry.filled AS n_present",
        "place",
        "n_rows",
        "n_incomplete_rows",
    )
    missing_pct = exact_percentage("n_missing", "n_cells", 2).alias("missing_pct")
    profile = counts.selectExpr("*", "n_missing + n_present AS n_cells").select(
        *counts.columns[:3], missing_pct, *counts.columns[3:]
    )
    meets_threshold = f"coalesce(missing_pct, 0) >= {min_missing_pct} AND n_missing >= {int(only_incomplete)}"
    return profile.where(f"place = 0 OR ({meets_threshold})")


def table_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the table's `n_rows`, `n_columns`, `n_missing` (null cells) and `missing_pct`."""
    totals = null_profile(df).where("place = 0")
    return totals.select(
        "n_rows", lit(len(df.columns)).alias("n_columns"), "n_missing", "missing_pct"
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute exact summary statistics for every numeric and string column.

    Both kinds get `n` and `n_distinct`. Numeric columns also get the mean, sample standard deviation, min, max and
    interpolated quartiles. String columns get their most frequent value, with ties going to the smallest value.
    """
    numeric_columns = columns_of_type(df, "number")
    string_columns = columns_of_type(df, "text")
    long_df = unpivot(df, [], numeric_columns)
    stat_exprs = {
        "mean": "avg(value)",
        "std": "stddev_samp(value)",
        "minimum": "min(value)",
        "maximum": "max(value)",
    }
    numeric_summary = aggregate(
        long_df, ["column_name"], {"n": "count(*)", **stat_exprs}
    ).join(order_statistics(long_df, ["column_name"]), "column_name")
    string_summary = aggregate(
        aggregate(
            unpivot(df, [], string_columns, "string"),
            ["column_name", "value"],
            {"frequency": "count(*)"},
        ),
        ["column_name"],
        {
            "n": "sum(frequency)",
            "n_distinct": "count(*)",
            "top_value": "min(struct(-frequency, value)).value",
            "top_count": "max(frequency)",
        },
    )
    column_kinds = [(name, "number") for name in numeric_columns] + [
        (name, "text") for name in string_columns
    ]
    return (
        inline_table(df.sparkSession, column_kinds, "column_name string, kind string")
        .join(union_all([numeric_summary, string_summary]), "column_name", "left")
        .fillna(0, ["n", "n_distinct"])
        .select("column_name", "kind", *_SUMMARY_COLUMNS, "top_value", "top_count")
    )


def describe_approximate(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Compute approximate summary statistics for numeric columns in a single scan that shuffles only sketches.

    Count, mean, standard deviation, min and max are exact. Quartiles have a relative rank error of at most
    `rank_error`, and `n_distinct` has a standard error under 1%.
    """

    def build_summary_expr(name: str) -> str:
        value = f"double({quote(name)})"
        quartiles = f"percentile_approx({value}, array(0.25, 0.5, 0.75), {round(1 / rank_error)})"
        n_distinct = f"hll_sketch_estimate(hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), 14))"
        stats = (
            f"count({value})",
            n_distinct,
            f"avg({value})",
            f"stddev_samp({value})",
        )
        quantiles = (
            f"min({value})",
            *(f"{quartiles}[{i}]" for i in range(3)),
            f"max({value})",
        )
        fields = ", ".join(
            f"{sql} AS {field}"
            for sql, field in zip(stats + quantiles, _SUMMARY_COLUMNS, strict=True)
        )
        return f"struct({literal(name)} AS column_name, {fields})"

    return df.selectExpr(
        f"array({', '.join(map(build_summary_expr, columns))}) AS summaries"
    ).selectExpr("inline(summaries)")
