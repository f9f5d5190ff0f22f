"""End-to-end dimensionality reduction for numeric columns with missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from larkspur.functions.quoting import sql_array, quote
from larkspur.learning import decomposition
from larkspur.learning.embedding import neighbor_embedding
from larkspur.learning.knn import apply_imputations, knn_imputations
from larkspur.operators.filters import rows_with_nulls
from larkspur.operators.scaling import SCALERS
from larkspur.plans.workspace import materialize

KERNEL_GAMMA = 10.0

# Each method fits on a DataFrame's `vector` column and returns a column of component scores.
_PROJECTIONS = {
    "pca": lambda df, key, n: decomposition.fit_pca(df, "vector", n).scores("vector"),
    "factors": lambda df, key, n: decomposition.fit_factor_analysis(
        df, "vector", n
    ).scores("vector"),
    "nmf": lambda df, key, n: decomposition.fit_nmf(df, key, "vector", n).weights(
        "vector"
    ),
    "kernel": lambda df, key, n: decomposition.fit_kernel_pca(
        df, key, "vector", n, KERNEL_GAMMA
    ).scores("vector"),
}
METHODS = (*_PROJECTIONS, "neighbors")


def reduce_dimensions(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    n_components: int,
    method: str = "pca",
    scaling: str = "standard",
) -> DataFrame:
    """Impute nulls with KNN, scale, and reduce dimensions using one of `METHODS`. Return the id and `scores`.

    'nmf' requires non-negative input, so it always scales to [0, 1]. All-null columns are treated as constant.
    """
    if method not in METHODS:
        raise ValueError(f"method must be one of {', '.join(METHODS)}")
    features_df = df.select(quote(id_column), *map(quote, columns))
    if not rows_with_nulls(features_df, columns).isEmpty():
        features_df = materialize(
            apply_imputations(
                features_df,
                id_column,
                columns,
                knn_imputations(features_df, id_column, columns),
            )
        )
    scaled_df = SCALERS["minmax" if method == "nmf" else scaling](
        features_df, columns
    ).transform(features_df)
    vectors = scaled_df.selectExpr(
        quote(id_column), f"transform({sql_array(columns)}, x -> nvl(x, 0D)) AS vector"
    )
    if method == "neighbors":
        return neighbor_embedding(vectors, id_column, "vector", n_components).toDF(
            id_column, "scores"
        )
    return vectors.select(
        quote(id_column),
        _PROJECTIONS[method](vectors, id_column, n_components).alias("scores"),
    )
