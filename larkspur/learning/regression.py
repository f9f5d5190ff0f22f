"""Regression estimators and model comparison on a single train/test split."""

import time
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, count, expr

from larkspur.functions.quoting import literal
from larkspur.learning.decomposition import moments
from larkspur.learning.features import with_prediction
from larkspur.learning.metrics import REGRESSION_METRICS
from larkspur.plans.bounded import inline_table, collect_aggregates
from larkspur.plans.concurrency import map_concurrently

_LEADERBOARD_SCHEMA = """model string, n_train bigint, n_test bigint, rmse double, rmsle double, r_squared double, seconds double,
    place int"""


class LinearModel(Model):
    """Predicts an intercept plus a weighted sum of `features`."""

    def __init__(
        self, intercept: float | None, coefficients: Sequence[float] = ()
    ) -> None:
        super().__init__()
        self.intercept = intercept
        self.coefficients = list(coefficients)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            f"get(_values, {i}) * {literal(weight)}"
            for i, weight in enumerate(self.coefficients)
        )
        prediction = expr(" + ".join([f"double({literal(self.intercept)})", *terms]))
        unpacked_df = dataset.withColumn("_values", vector_to_array(col("features")))
        return unpacked_df.withColumn("prediction", prediction).drop("_values")


class MeanRegressor(Estimator):
    """Baseline regressor that predicts the mean training `label` for every row."""

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return LinearModel(*collect_aggregates(dataset, ["avg(label)"]))


class Ridge(Estimator):
    """Minimises the sum of squared errors plus `penalty` times the sum of squared coefficients, on unscaled features.

    The L2 penalty is absolute, whereas MLlib's is relative to the row count and the label's standard deviation. The
    sufficient statistics are computed once and reused for all penalty values.
    """

    penalty = Param(
        Params._dummy(),
        "penalty",
        "weight of the squared coefficients; 0 gives least squares",
    )

    def __init__(self, penalty: float = 0.0) -> None:
        super().__init__()
        self._set(penalty=penalty)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, LinearModel]]:
        augmented_df = dataset.select(
            array_append(vector_to_array(col("features")), col("label")).alias("vector")
        )
        _, mean, scatter = moments(augmented_df, "vector")

        def solve(param_map: dict) -> LinearModel:
            penalty_matrix = self.copy(param_map).getOrDefault(self.penalty) * np.eye(
                len(mean) - 1
            )
            coefficients = np.linalg.lstsq(
                scatter[:-1, :-1] + penalty_matrix, scatter[:-1, -1]
            )[0]
            return LinearModel(mean[-1] - mean[:-1] @ coefficients, coefficients)

        return iter(list(enumerate(map(solve, paramMaps))))

    def _fit(self, dataset: DataFrame) -> LinearModel:
        return next(self.fitMultiple(dataset, [{}]))[1]


def leaderboard(
    train_df: DataFrame, test_df: DataFrame, regressors: Mapping[str, Estimator]
) -> DataFrame:
    """Fit the regressors concurrently to predict `label` from `features`, and rank them by test RMSE.

    Return one row per `model` with the row counts, `REGRESSION_METRICS`, elapsed `seconds` and rank (`place`).
    """
    n_train = train_df.count()

    def fit_and_evaluate(name: str) -> tuple:
        start_time = time.monotonic()
        predictions = with_prediction(
            regressors[name].fit(train_df), test_df, "predicted"
        )
        metrics = (
            metric_fn(col("label"), col("predicted"))
            for metric_fn in REGRESSION_METRICS.values()
        )
        return (
            name,
            n_train,
            *predictions.agg(count("*"), *metrics).collect()[0],
            time.monotonic() - start_time,
        )

    results = map_concurrently(train_df.sparkSession, fit_and_evaluate, regressors)
    results.sort(key=lambda result: (result[3] is None, result[3] or 0.0, result[0]))
    return inline_table(
        train_df.sparkSession,
        [(*result, rank) for rank, result in enumerate(results, 1)],
        _LEADERBOARD_SCHEMA,
    )
