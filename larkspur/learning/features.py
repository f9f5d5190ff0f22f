"""Helpers for preparing MLlib features and labels and extracting predictions."""

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get

from larkspur.functions.quoting import sql_array, literal, quote
from larkspur.operators.columns import require_columns
from larkspur.plans.layout import repartition_for_training
from larkspur.plans.workspace import materialize

# Placeholder for missing values. It is smaller than any real value, so a tree split can isolate the missing rows.
MISSING_SENTINEL = -1e30


def as_vector(column: Column | str, n_features: int) -> Column:
    """Convert an array to a `features` vector column. The size metadata saves MLlib a job to infer it."""
    vector = array_to_vector(col(column) if isinstance(column, str) else column)
    return vector.alias("features", metadata={"ml_attr": {"num_attrs": n_features}})


def feature_array(df: DataFrame, features: Sequence[str]) -> Column:
    """Build an ordered array of `features`, filling nulls and NaNs with `MISSING_SENTINEL`. Missing columns raise."""
    require_columns(df, features)
    return expr(
        f"transform({sql_array(features)}, value -> coalesce(nanvl(value, NULL), {literal(MISSING_SENTINEL)}))"
    )


def feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    """Return the `feature_array` as a vector column named `features`."""
    return as_vector(feature_array(df, features), len(features))


def class_label(index: Column, n_classes: int = 2) -> Column:
    """Convert a zero-based class index to a `label` column. The metadata preserves classes absent from a fold."""
    return index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )


def build_training_table(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    *extra_columns: Column | str,
    n_fits: int = 1,
) -> DataFrame:
    """Materialize the id, `features` and `extra_columns`, partitioned so that seeded fits are reproducible."""
    vectors = df.select(quote(id_column), feature_vector(df, features), *extra_columns)
    n_values = df.select(quote(id_column)).count() * len(features)
    return materialize(repartition_for_training(vectors, [id_column], n_values, n_fits))


def with_prediction(model: Model, df: DataFrame, output_column: str) -> DataFrame:
    """Add the model's prediction for `features`: a classifier's probability of class 1, or a regressor's value."""
    is_classifier = isinstance(model, ProbabilisticClassificationModel)
    prediction = (
        get(vector_to_array(col("probability")), 1)
        if is_classifier
        else col("prediction")
    )
    return model.transform(df).select(
        *map(quote, df.columns), prediction.alias(output_column)
    )
