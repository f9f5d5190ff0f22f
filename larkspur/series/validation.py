"""Time series cross-validation of a global regressor shared by all series."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from larkspur.functions.quoting import sql_array, literal, quote
from larkspur.learning.features import feature_vector, with_prediction
from larkspur.operators.aggregation import aggregate
from larkspur.operators.sets import union_all, union_tagged
from larkspur.plans.bounded import collect_bounded, inline_table
from larkspur.plans.concurrency import map_concurrently
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize
from larkspur.series.folds import holdout_size, holdout_split
from larkspur.series.least_squares import triangular_factor
from larkspur.series.panel import Panel
from larkspur.settings import CATEGORIES

FIT_KEYS = ("scheme", "fold")
HOLDOUT = "holdout"

# Takes points with a `role` column, feature names and target names. Trains on each fold's 'train' points and returns
# its 'test' points once per target, numbered from 1 in `horizon`, with the `actual` and `predicted` values.
Regressor = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def least_squares(
    points: DataFrame, features: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Fit ordinary least squares with an intercept for all folds in one pass, and predict their test points.

    Implements `Regressor`. A fold without a unique solution produces no predictions.
    """
    columns = [quote(name) for name in (*features, *targets)]
    n_features = len(features)
    moments = {
        "means": f"array({', '.join(f'avg({name})' for name in columns)})",
        "products": f"array({', '.join(f'covar_pop({a}, {b})' for a, b in combinations_with_replacement(columns, 2))})",
    }
    models = []
    fold_moments = aggregate(points.where("role = 'train'"), FIT_KEYS, moments)
    for *fit_key, means, products in collect_bounded(
        fold_moments, CATEGORIES.of(points), "folds"
    ):
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = covariance.T[
            np.triu_indices(len(columns))
        ] = products
        if not np.isnan(triangular_factor(covariance[:n_features, :n_features])).any():
            slopes = np.linalg.solve(
                covariance[:n_features, :n_features],
                covariance[:n_features, n_features:],
            ).T
            models.append(
                (
                    *fit_key,
                    slopes.tolist(),
                    (means[n_features:] - slopes @ means[:n_features]).tolist(),
                )
            )
    schema = (
        "scheme string, fold int, slopes array<array<double>>, intercepts array<double>"
    )
    test_df = join_lookup(
        points.where("role = 'test'"),
        inline_table(points.sparkSession, models, schema),
        FIT_KEYS,
        "inner",
    )
    dot_product = " + ".join(
        f"slopes[pos][{i}] * {name}" for i, name in enumerate(columns[:n_features])
    )
    return test_df.selectExpr("*", f"posexplode({sql_array(targets)})").selectExpr(
        *FIT_KEYS,
        "pos + 1 AS horizon",
        "col AS actual",
        f"intercepts[pos] + {dot_product} AS predicted",
    )


def from_estimator(estimator: Estimator) -> Regressor:
    """Wrap an MLlib regressor as a `Regressor`."""
    return partial(_fit_and_predict, estimator)


def cross_validate(
    panel: Panel,
    features: Sequence[str],
    targets: Sequence[str],
    schemes: Mapping[str, Callable[[Panel, int], DataFrame]],
    n_folds: int = 5,
    test_fraction: float = 0.3,
    regressor: Regressor = least_squares,
) -> DataFrame:
    """Cross-validate the regressor, returning `n_train`, `n_test`, `mae` and `rmse` per `scheme`, `fold` and `horizon`.

    The last `test_fraction` of each series is held out, and the schemes (functions from `folds`) split the remainder.
    The `HOLDOUT` scheme has a single fold, which trains on the whole remainder and tests on the held-out points.
    """
    panel = panel.map(materialize)
    development = panel.head(f"n - {holdout_size(test_fraction)}")
    splits = {name: split(development, n_folds) for name, split in schemes.items()}
    points = union_tagged(
        splits | {HOLDOUT: holdout_split(panel, test_fraction)}, "scheme"
    )

    fold_sizes = aggregate(
        points,
        FIT_KEYS,
        {f"n_{role}": f"count_if(role = '{role}')" for role in ("train", "test")},
    )
    metric_aggs = {
        "mae": "avg(abs(actual - predicted))",
        "rmse": "sqrt(avg(pow(actual - predicted, 2)))",
    }
    metrics = aggregate(
        regressor(points, features, targets), [*FIT_KEYS, "horizon"], metric_aggs
    )
    fold_horizons = product(
        [*product(schemes, range(n_folds)), (HOLDOUT, 0)], range(1, len(targets) + 1)
    )
    schema = "scheme string, fold int, horizon int"
    grid = inline_table(
        points.sparkSession,
        [(*fit_key, horizon) for fit_key, horizon in fold_horizons],
        schema,
    )
    return (
        grid.join(fold_sizes, list(FIT_KEYS), "left")
        .fillna(0)
        .join(metrics, [*FIT_KEYS, "horizon"], "left")
    )


def _fit_and_predict(
    estimator: Estimator,
    points: DataFrame,
    features: Sequence[str],
    targets: Sequence[str],
) -> DataFrame:
    def fit_and_predict_fold(task: tuple) -> DataFrame:
        (scheme, fold), (horizon, target) = task
        fold_df = points.where(f"scheme = {literal(scheme)} AND fold = {fold}")
        dataset = fold_df.select(
            *FIT_KEYS,
            "role",
            feature_vector(fold_df, features),
            col(quote(target)).alias("label"),
        )
        model = estimator.fit(dataset.where("role = 'train'"))
        predictions = with_prediction(
            model, dataset.where("role = 'test'"), "predicted"
        )
        return predictions.selectExpr(
            *FIT_KEYS, f"{horizon} AS horizon", "label AS actual", "predicted"
        )

    spark = points.sparkSession
    train_folds = points.where("role = 'train'").select(*FIT_KEYS).distinct()
    tasks = product(
        collect_bounded(train_folds, CATEGORIES.of(points), "folds"),
        enumerate(targets, 1),
    )
    empty_df = inline_table(
        spark,
        [],
        "scheme string, fold int, horizon int, actual double, predicted double",
    )
    return union_all([empty_df, *map_concurrently(spark, fit_and_predict_fold, tasks)])
