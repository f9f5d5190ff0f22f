import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from larkspur.learning.cells import cogroup_by_cell
from larkspur.learning.knn import knn_errors, knn_imputations, knn_predict
from larkspur.plans.bounded import inline_table
from tests.support import assert_rows


def vectors(spark, matrix, id_col):
    rows = [
        (i, i % 2, [None if np.isnan(x) else x for x in row])
        for i, row in enumerate(matrix)
    ]
    return inline_table(spark, rows, f"{id_col} int, space int, vector array<double>")


def test_cogroup_limits_query_batch_size_independently(spark):
    queries_df, points_df = (
        spark.range(8000).selectExpr(f"id AS {id_col}", "0 AS cell")
        for id_col in ("query", "point")
    )

    def get_batch_sizes(queries, points):
        return pa.table({"guests": [len(queries)], "hosts": [len(points)]})

    batch_sizes = cogroup_by_cell(
        queries_df,
        points_df,
        get_batch_sizes,
        "guests bigint, hosts bigint",
        10_000,
        200,
    ).toPandas()
    assert (
        batch_sizes.guests.sum() == 8000
        and batch_sizes.guests.max() < 300
        and set(batch_sizes.hosts) == {8000}
    )


def test_knn_gives_exact_matches_full_weight_and_breaks_ties_by_label(spark):
    train_df = inline_table(
        spark,
        [(1, 0.0, "b", 1.0), (2, 0.0, "a", 3.0), (3, 1.0, "c", 8.0)],
        "id int, x double, c string, y double",
    )
    queries_df = inline_table(spark, [(8, 0.0), (9, 0.75)], "id int, x double")
    assert_rows(
        knn_predict(queries_df, train_df, "id", ["x"], ["c"], ["y"]),
        [(8, "a", 2.0), (9, "c", 5.6)],
    )
    assert_rows(
        knn_predict(queries_df, train_df.where("id < 0"), "id", ["x"], ["c"], ["y"]),
        [(8, None, None), (9, None, None)],
    )


def test_regression_errors_include_k_larger_than_training_set(spark):
    df = inline_table(
        spark,
        [(0, 0.0, 0.0), (1, 4.0, 4.0), (2, 1.0, 1.0), (3, 3.0, 3.0)],
        "id int, x double, y double",
    )
    errors_df = knn_errors(
        df, "id", ["x"], "y", [col("id") >= 2], range(1, 4), regression=True
    )
    assert_rows(errors_df, [(1, 0, 100.0), (2, 0, 0.0), (3, 0, 0.0)])


def test_imputation_falls_back_to_mean_without_donors(spark):
    df = inline_table(
        spark,
        [(1, 2.0, None), (2, 4.0, None), (3, None, None)],
        "id int, a double, empty double",
    )
    expected = [(3, "a", False, 3.0), *((i, "empty", False, None) for i in (1, 2, 3))]
    assert_rows(knn_imputations(df, "id", ["a", "empty"]), expected)


def test_index_per_missingness_pattern_does_not_change_imputations(spark, monkeypatch):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random((400, 4)) < 0.3, None, rng.normal(size=(400, 4)).round(1)
    )
    schema = "id int, a double, b double, c double, d double"
    df = inline_table(spark, [(i, *row) for i, row in enumerate(values)], schema)
    shared_index_rows = knn_imputations(df, "id", list("abcd")).collect()
    monkeypatch.setattr("larkspur.learning.knn._QUESTIONS_PER_INDEX", 12)
    assert_rows(knn_imputations(df, "id", list("abcd")), shared_index_rows)
