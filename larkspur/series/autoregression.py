"""Multivariate forecasting with a vector autoregression (VAR) fitted to each differenced series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode, size

from larkspur.functions.quoting import sql_literals
from larkspur.operators.aggregation import aggregate
from larkspur.plans.lookup import join_lookup
from larkspur.plans.matrices import ragged_to_arrow, ragged_to_numpy
from larkspur.series.folds import holdout_size
from larkspur.series.least_squares import (
    cross_products,
    lag_matrix,
    get_owned_points,
    triangular_factor,
)
from larkspur.series.panel import SERIES, TIME, Panel, SeriesChunk


def backtest_autoregression(
    panel: Panel, n_lags: int = 5, diff_order: int = 1, test_share: float = 0.3
) -> DataFrame:
    """Return the 1-based `step`, `actual` value and `forecast` per series, `variable` and holdout point.

    Differences of order `diff_order` are regressed on an intercept and `n_lags` lagged differences of all variables,
    using only the training data. Forecasts are generated recursively and integrated back to levels. Series with
    linearly dependent regressors produce no rows.
    """
    if n_lags < 1 or diff_order not in (1, 2):
        raise ValueError(
            "an autoregression takes at least one lag, of first or second differences"
        )
    n_vars = len(panel.variables)
    lookback = n_lags + diff_order
    state_size = 1 + n_vars * lookback

    def compute_chunk_stats(chunk: SeriesChunk) -> np.ndarray:
        diffs = np.diff(chunk.values, diff_order, axis=0)
        first_idx = max(chunk.owned, lookback) - chunk.start - diff_order
        lagged_diffs = (lag_matrix(variable, first_idx, n_lags) for variable in diffs.T)
        gram = cross_products(
            np.ones(len(diffs[first_idx:])), *lagged_diffs, diffs[first_idx:]
        )
        return np.append(get_owned_points(chunk, chunk.n - lookback, lookback), gram)

    def fit(stats: np.ndarray, n: int) -> np.ndarray:
        last_values, gram = np.split(stats, [lookback * n_vars])
        model = _fit_transition_matrix(
            last_values.reshape(-1, n_vars),
            gram.reshape(-1, 1 + n_vars * (n_lags + 1)),
            n_lags,
        ).ravel()
        return np.column_stack([np.arange(len(model)), model])

    @arrow_udf("array<double>")
    def forecast(models: pa.Array, offsets: pa.Array, lengths: pa.Array) -> pa.Array:
        rows = zip(ragged_to_numpy(models), offsets.to_pylist(), lengths.to_pylist())
        with np.errstate(all="ignore"):
            states = (
                _forecast_states(model.reshape(-1, state_size), *step_args)
                for model, *step_args in rows
            )
            return ragged_to_arrow(
                [chunk_states[:, -n_vars:].ravel() for chunk_states in states]
            )

    n_train = f"(n - {holdout_size(test_share)})"
    model_entries = panel.head(n_train).reduce(
        compute_chunk_stats, fit, ["place", "entry"], context=lookback
    )
    models = aggregate(
        model_entries,
        [SERIES],
        {"model": "sort_array(collect_list(struct(place, entry))).entry"},
    )
    holdout = (
        panel.where(f"t > {n_train}")
        .derive({"t": f"t - {n_train}", "n": f"n - {n_train}"})
        .packed()
        .rows()
    )
    forecasts = join_lookup(holdout, models, [SERIES], "inner").select(
        "*",
        posexplode(forecast("model", "start", size("times"))).alias("pos", "forecast"),
    )
    return forecasts.selectExpr(
        SERIES,
        f"array({sql_literals(panel.variables)})[pos % {n_vars}] AS variable",
        f"times[int(pos div {n_vars})] AS {TIME}",
        f"start + pos div {n_vars} + 1 AS step",
        "points[pos] AS actual",
        "forecast",
    )


def _fit_transition_matrix(
    last_values: np.ndarray, gram: np.ndarray, n_lags: int
) -> np.ndarray:
    """Return the final state stacked above the transition matrix, or an empty array if the fit is not unique.

    The state is a row vector holding a constant 1, each variable's latest differences, and the cumulative sums that
    integrate those differences back to levels.
    """
    n_vars = last_values.shape[1]
    diff_order = len(last_values) - n_lags
    n_regressors = 1 + n_vars * n_lags
    factor = triangular_factor(gram[:n_regressors, :n_regressors])
    if np.isnan(factor).any():
        return np.zeros(0)
    integrated = [
        np.diff(last_values, order, axis=0)[-1] for order in reversed(range(diff_order))
    ]
    state = np.concatenate(
        [[1], np.diff(last_values, diff_order, axis=0)[::-1].T.ravel(), *integrated]
    )

    transition = np.eye(len(state))
    diff_coefs = np.zeros((len(state), n_vars))
    diff_coefs[:n_regressors] = np.linalg.solve(
        factor.T, np.linalg.solve(factor, gram[:n_regressors, n_regressors:])
    )
    transition[:, 1:n_regressors] = np.eye(len(state))[:, : n_regressors - 1]
    transition[:, 1:n_regressors:n_lags] = diff_coefs
    for start in range(n_regressors, len(state), n_vars):
        transition[:, start : start + n_vars] += diff_coefs
        diff_coefs = transition[:, start : start + n_vars]
    return np.vstack([state, transition])


def _forecast_states(model: np.ndarray, offset: int, length: int) -> np.ndarray:
    """Forecast `length` states after skipping `offset` steps.

    Using powers of the transition matrix lets each chunk be forecast independently.
    """
    states = model[:1] @ np.linalg.matrix_power(model[1:], offset + 1)
    transition_power = model[1:]
    while len(states) < length:
        states = np.vstack([states, states @ transition_power])
        transition_power = transition_power @ transition_power
    return states[:length]
