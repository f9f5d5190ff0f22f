"""K-nearest-neighbour (KNN) prediction and imputation with inverse distance weighting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    posexplode,
    row_number,
    struct,
    transform,
)

from larkspur.functions.quoting import sql_array, sql_literals, named, quote
from larkspur.learning.neighbors import nearest_neighbors
from larkspur.operators.aggregation import aggregate
from larkspur.operators.imputation import fit_fill_values
from larkspur.operators.rowwise import derive
from larkspur.plans.bounded import inline_table
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize

# A dedicated index requires a copy of the donor rows; it takes about this many queries to amortize that cost.
_QUESTIONS_PER_INDEX = 1000
_MAX_INDEXES = 512


def knn_predict(
    query_df: DataFrame,
    train_df: DataFrame,
    id_column: str,
    features: Sequence[str],
    class_targets: Sequence[str] = (),
    numeric_targets: Sequence[str] = (),
    k: int = 10,
) -> DataFrame:
    """Predict `class_targets` by weighted vote and `numeric_targets` by weighted mean for each row of `query_df`.

    The search is exact, and tied votes resolve to the smallest label. Predictions are null if `train_df` is empty.
    """
    vector_expr = f"{sql_array(features)} AS vector"
    key = quote(id_column)
    points = train_df.selectExpr(
        f"{key} AS _neighbor",
        vector_expr,
        *map(quote, [*class_targets, *numeric_targets]),
    )
    neighbors = nearest_neighbors(query_df.selectExpr(key, vector_expr), points, k)
    votes = {
        f"_for_{name}": F.sum("weight").over(Window.partitionBy(key, quote(name)))
        for name in class_targets
    }
    mode_exprs = {
        name: f"min(struct(-{quote(f'_for_{name}')}, {quote(name)} AS label)).label"
        for name in class_targets
    }
    mean_exprs = {
        name: f"sum(weight * {quote(name)}) / sum(weight)" for name in numeric_targets
    }
    predictions = aggregate(
        neighbors.repartition(key).withColumns(votes),
        [id_column],
        mode_exprs | mean_exprs,
    )
    return query_df.select(key).join(predictions, id_column, "left")


def knn_errors(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    label_column: str,
    test_conditions: Sequence[Column],
    k_values: range,
    regression: bool = False,
) -> DataFrame:
    """Return `error_pct` per `k` and `split`, testing on rows that match the split's condition and training on the rest.

    The error is the misclassification rate, or one minus R squared if `regression` is set. A single search at the
    largest k is reused for all smaller values through running sums.
    """
    test_flags = posexplode(array(*test_conditions)).alias("space", "tested")
    splits = df.select(
        named(id_column).alias("id"),
        expr(sql_array(features)).alias("vector"),
        named(label_column).alias("truth"),
        test_flags,
    )
    queries = splits.where("tested").selectExpr(
        "id", "space AS split", "truth", "space", "vector"
    )
    points = splits.where("NOT tested").selectExpr(
        "id AS neighbor", "truth AS label", "space", "vector"
    )
    neighbors = nearest_neighbors(
        queries, points, max(k_values), n_spaces=len(test_conditions)
    ).repartition("id", "split")

    def running_window(*keys: str) -> Window:
        return Window.partitionBy("id", "split", *keys).orderBy("rank")

    if regression:
        prediction = F.sum(col("weight") * col("label")).over(running_window()) / F.sum(
            "weight"
        ).over(running_window())
        error_expr = "100 * try_divide(avg(pow(predicted - truth, 2)), var_pop(truth))"
    else:
        # A label's total weight never decreases with k, so the highest running total so far gives the prediction.
        neighbors = neighbors.withColumn(
            "support", F.sum("weight").over(running_window("label"))
        )
        prediction = F.min(struct(-col("support"), "label")).over(running_window())[
            "label"
        ]
        error_expr = "100 * count_if(predicted != truth) / count(*)"
    predictions_by_k = neighbors.withColumn("predicted", prediction).selectExpr(
        "split",
        "truth",
        "predicted",
        f"explode(sequence(rank, IF(rank = n_found, {max(k_values)}, rank))) AS k",
    )
    return aggregate(
        predictions_by_k.where(f"k IN ({sql_literals(k_values)})"),
        ["k", "split"],
        {"error_pct": error_expr},
    )


def choose_k(errors: DataFrame) -> DataFrame:
    """Return each k's minimum and mean `knn_errors` across splits. `best` flags the smallest k with the lowest minimum."""
    summary = aggregate(
        errors,
        ["k"],
        {"least_error_pct": "min(error_pct)", "mean_error_pct": "avg(error_pct)"},
    )
    return summary.withColumn(
        "best",
        row_number().over(Window.orderBy(asc_nulls_last("least_error_pct"), "k")) == 1,
    )


def knn_imputations(
    df: DataFrame, id_column: str, columns: Sequence[str], k: int = 10
) -> DataFrame:
    """Return one row per null value, with the id, `column_name`, `has_donor` and the `imputed` value.

    Donors are rows that are non-null in the target column and share another non-null column with the imputed row.
    The value is the weighted mean of the k nearest donors (exact search), or the column mean if there are none.
    """
    vectors = df.selectExpr(quote(id_column), f"{sql_array(columns)} AS pattern")
    missing_df = (
        vectors.selectExpr("*", "posexplode(pattern) AS (gap, value)")
        .where("value IS NULL")
        .drop("value")
    )
    # Deduplicate queries: identical rows get the same result, and mostly null rows are common and costly to search.
    distinct_queries = (
        missing_df.select("pattern", "gap")
        .distinct()
        .withColumn("axes", transform("pattern", isnotnull))
    )
    distinct_queries = materialize(distinct_queries)
    indexes = _plan_donor_indexes(distinct_queries, len(columns))
    index_rows = ((space, *index) for space, index in enumerate(indexes))
    spaces = inline_table(
        df.sparkSession, index_rows, "space int, gap int, axes array<boolean>"
    )
    queries = join_lookup(distinct_queries, spaces, ["gap", "axes"]).selectExpr(
        "pattern", "gap", "pattern AS vector", "nvl(space, gap) AS space"
    )
    index_structs = (
        struct(lit(target).alias("gap"), lit(axes).alias("axes"))
        for target, axes in indexes
    )
    exploded_indexes = posexplode(array(*index_structs))
    donors = vectors.select("*", exploded_indexes.alias("space", "index")).selectExpr(
        quote(id_column),
        "pattern[index.gap] AS value",
        "space",
        "zip_with(pattern, index.axes, (x, used) -> IF(used, x, NULL)) AS vector",
    )
    neighbors = nearest_neighbors(
        queries, donors.where("value IS NOT NULL"), k, n_spaces=len(indexes)
    )
    weighted_mean = (
        "least(greatest(sum(weight * value) / sum(weight), min(value)), max(value))"
    )
    imputed_values = aggregate(neighbors, ["pattern", "gap"], {"answer": weighted_mean})
    means = fit_fill_values(df, columns, ["mean"])["mean"]
    return join_lookup(missing_df, imputed_values, ["pattern", "gap"]).selectExpr(
        quote(id_column),
        f"array({sql_literals(columns)})[gap] AS column_name",
        "answer IS NOT NULL AS has_donor",
        f"coalesce(answer, array({sql_literals(means.values())})[gap]) AS imputed",
    )


def apply_imputations(
    df: DataFrame, id_column: str, columns: Sequence[str], imputations: DataFrame
) -> DataFrame:
    """Fill nulls with the values from `knn_imputations`, leaving non-null values unchanged."""
    fill_values = aggregate(
        imputations,
        [id_column],
        {"_fills": "map_from_entries(collect_list(struct(column_name, imputed)))"},
    )
    fill_exprs = {
        name: f"coalesce({quote(name)}, _fills[{sql_literals([name])}])"
        for name in columns
    }
    return derive(df.join(fill_values, id_column, "left"), fill_exprs).selectExpr(
        *map(quote, df.columns)
    )


def _plan_donor_indexes(
    queries: DataFrame, n_columns: int
) -> list[tuple[int, list[bool]]]:
    """Return the target column position and the mask of split axes for each donor index.

    An index over all axes prunes poorly for rows with many nulls, so each common null pattern gets a dedicated index
    over its non-null axes. Rare patterns share one index per column, which affects performance but not results.
    """
    pattern_counts = aggregate(
        queries.where("array_contains(axes, true)"), ["gap", "axes"], {"n": "count(*)"}
    )
    common_patterns = (
        pattern_counts.where(col("n") >= _QUESTIONS_PER_INDEX)
        .orderBy(desc("n"), "gap", "axes")
        .take(_MAX_INDEXES)
    )
    return [(target, [True] * n_columns) for target in range(n_columns)] + [
        (row.gap, row.axes) for row in common_patterns
    ]
