import numpy as np
import pytest
from larkspur.learning.reduction import METHODS, reduce_dimensions
from larkspur.plans.bounded import inline_table
from tests import by_hand


def make_vectors_df(spark, matrix):
    return inline_table(
        spark,
        enumerate(np.asarray(matrix, float).tolist()),
        "id int, vector array<double>",
    )


@pytest.mark.parametrize("method", METHODS)
def test_reduction_preserves_class_separation_with_missing_values(spark, method):
    df = spark.range(60).selectExpr(
        "id",
        "id % 2 * 9 + id / 900 AS a",
        "IF(id < 6, NULL, 5 - id % 2 * 5) AS b",
        "double(NULL) AS empty",
    )
    reduced = reduce_dimensions(df, "id", ["a", "b", "empty"], 2, method).toPandas()
    assert len(reduced) == 60
    assert (
        by_hand.nearest_centroid_accuracy(np.stack(reduced.scores), reduced.id % 2) == 1
    )
