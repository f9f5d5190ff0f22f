"""Hyperparameter tuning with cross-validation."""

import math
import random
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, posexplode

from larkspur.errors import NoRowsError
from larkspur.functions.quoting import sql_literals, named, quote
from larkspur.learning.features import class_label, with_prediction
from larkspur.learning.metrics import auc_by, log_loss, with_pooled
from larkspur.operators.custom import Metric
from larkspur.plans.bounded import collect_bounded
from larkspur.plans.concurrency import map_concurrently
from larkspur.plans.workspace import materialize
from larkspur.settings import CATEGORIES

ParamGrid = Mapping[str, Sequence[object]]


class Trial(NamedTuple):
    settings: dict[str, object]
    cv_error: float


class SearchResult(NamedTuple):
    """All trials in grid order, the lowest-error trial (the first on ties), and its model refitted on all rows."""

    trials: list[Trial]
    best: Trial
    model: Model


def random_search(
    estimator: Estimator,
    grid: ParamGrid,
    train_df: DataFrame,
    loss: Metric,
    n_trials: int = 10,
    seed: int = 0,
) -> SearchResult:
    """Cross-validate up to `n_trials` distinct parameter combinations sampled from `grid`.

    `train_df` must have `features`, `label` and `fold` columns. A trial's error is its mean loss over the non-empty
    folds. Unlike MLlib's `CrossValidator`, this runs folds concurrently and evaluates each fold's models in one pass.
    """
    spark = train_df.sparkSession
    shape = [len(values) for values in grid.values()]
    indices = sorted(
        random.Random(seed).sample(
            range(math.prod(shape)), min(n_trials, math.prod(shape))
        )
    )
    candidates = [
        {name: grid[name][i] for name, i in zip(grid, np.unravel_index(index, shape))}
        for index in indices
    ]
    param_maps = [
        {estimator.getParam(name): value for name, value in params.items()}
        for params in candidates
    ]

    def evaluate_fold(fold: int) -> list[float]:
        validation_df = train_df.where(col("fold") == fold)
        for index, model in enumerate(
            estimator.fit(train_df.where(col("fold") != fold), param_maps)
        ):
            validation_df = with_prediction(model, validation_df, f"_p{index}")
        predictions = posexplode(
            array(*(f"_p{index}" for index in range(len(param_maps))))
        )
        errors_df = (
            validation_df.select("label", predictions)
            .groupBy("pos")
            .agg(loss(col("label"), col("col")))
        )
        return [value for _, value in sorted(errors_df.collect())]

    folds = sorted(
        fold
        for (fold,) in collect_bounded(
            train_df.select("fold").distinct(), CATEGORIES.of(train_df), "folds"
        )
    )
    if len(folds) < 2:
        raise ValueError("cross-validation needs rows in at least two folds")
    trials = list(
        map(
            Trial,
            candidates,
            np.mean(map_concurrently(spark, evaluate_fold, folds), axis=0).tolist(),
        )
    )
    best_trial = min(trials, key=lambda trial: trial.cv_error)
    return SearchResult(
        trials,
        best_trial,
        estimator.fit(train_df, param_maps[trials.index(best_trial)]),
    )


def one_vs_rest(
    estimator: Estimator,
    grid: ParamGrid,
    train_df: DataFrame,
    test_df: DataFrame,
    label: str,
) -> DataFrame:
    """Tune a one-vs-rest classifier for each class of `label` and evaluate it on the test set.

    Returns one row per test row and `candidate` class, with `is_class`, the model's `score`, `class_auc`,
    `micro_auc` (pooled over all output rows) and `macro_auc` (averaged over the classes).
    """
    class_rows = collect_bounded(
        train_df.select(named(label)).distinct(), CATEGORIES.of(train_df), "classes"
    )
    classes = sorted(value for (value,) in class_rows)
    if not classes:
        raise NoRowsError("there are no training rows")

    def tune_classifier(positive_class: object) -> Model:
        binary_df = train_df.select(
            "features", "fold", class_label(named(label) == positive_class)
        )
        return random_search(estimator, grid, binary_df, log_loss).model

    scored_df = test_df
    score_columns = [f"_score_{index}" for index in range(len(classes))]
    for model, name in zip(
        map_concurrently(train_df.sparkSession, tune_classifier, classes), score_columns
    ):
        scored_df = with_prediction(model, scored_df, name)
    passthrough_columns = [
        quote(name) for name in test_df.columns if name != "features"
    ]
    long_df = scored_df.selectExpr(
        *passthrough_columns,
        f"posexplode(array({', '.join(score_columns)})) AS (number, score)",
    )
    long_df = long_df.withColumn(
        "candidate", expr(f"array({sql_literals(classes)})[number]")
    )
    long_df = materialize(
        long_df.withColumn("is_class", named(label) == col("candidate"))
    )

    aucs = auc_by(
        with_pooled(long_df, "number", -1), "number", col("is_class"), "score"
    )
    class_aucs = [aucs.get(index) for index in range(len(classes))]
    valid_aucs = [auc for auc in class_aucs if auc is not None]
    return long_df.selectExpr(
        *passthrough_columns,
        "candidate",
        "is_class",
        "score",
        f"double(array({sql_literals(class_aucs)})[number]) AS class_auc",
        f"double({sql_literals([aucs.get(-1)])}) AS micro_auc",
        f"double({sql_literals([sum(valid_aucs) / len(valid_aucs) if valid_aucs else None])}) AS macro_auc",
    )
