"""Granger causality and cointegration tests between the variables of a series."""

from dataclasses import replace
from itertools import permutations

import numpy as np
from pyspark.sql import DataFrame

from larkspur.functions.quoting import literal, sql_literals, quote
from larkspur.functions.tails import chi_square_tail
from larkspur.series.least_squares import (
    COLLINEAR,
    cross_products,
    lag_matrix,
    get_owned_points,
    triangular_factor,
)
from larkspur.series.panel import SERIES, Panel, SeriesChunk
from larkspur.series.stationarity import MIN_TEST_POINTS, unit_root_statistics

# Critical values of the trace statistic without deterministic terms, per significance level, for one to six
# variables beyond the tested rank. Computed by the method of MacKinnon, Haug and Michelis (1999).
TRACE_CRITICAL_VALUES = {
    0.10: (2.9762, 10.4741, 21.7781, 37.0339, 56.2839, 79.5329),
    0.05: (4.1296, 12.3212, 24.2761, 40.1749, 60.0627, 83.9383),
    0.01: (6.9406, 16.3640, 29.5147, 46.5716, 67.6367, 92.7136),
}


def granger_matrix(panel: Panel, max_lag: int = 12, min_points: int = 50) -> DataFrame:
    """Test whether `predictor` Granger-causes `response`, for each series and ordered pair of variables.

    `min_p`, rounded to four decimals, and `max_statistic` summarize the chi-square tests at lags 1 to `max_lag`.
    Both are null if any regression is degenerate, for example when a variable is constant.
    """
    n_vars = len(panel.variables)
    pairs = np.array(list(permutations(range(n_vars), 2)))

    def build_design(values: np.ndarray, offset: int) -> list[np.ndarray]:
        current = values[offset:]
        return [
            current,
            np.ones(len(current)),
            *(lag_matrix(variable, offset, max_lag) for variable in values.T),
        ]

    def compute_partial_sums(chunk: SeriesChunk) -> np.ndarray:
        products = cross_products(
            *build_design(chunk.values, max(chunk.owned, max_lag) - chunk.start)
        )
        return np.concatenate(
            [get_owned_points(chunk, 0, max_lag).ravel(), products.ravel()]
        )

    # Design matrix column indices per lag and pair, ordered as: constant, response lags, predictor lags, response.
    lag_idx = n_vars + 1 + max_lag * pairs[:, :, None] + np.arange(max_lag)
    const_idx = np.full(len(pairs), n_vars)
    cols = [
        np.column_stack([const_idx, *lag_idx[:, :, :lag].swapaxes(0, 1), pairs[:, 0]])
        for lag in range(max_lag + 1)
    ]

    def compute_statistics(totals: np.ndarray, n: int) -> np.ndarray:
        head, products = np.split(totals, [max_lag * n_vars])
        # Shorter lags can also use the first points. The selected columns never read the zero padding before them.
        head_rows = np.column_stack(
            build_design(
                np.vstack([np.zeros((max_lag, n_vars)), head.reshape(-1, n_vars)]),
                max_lag,
            )
        )
        statistics = np.empty((max_lag, len(pairs)))
        for lag in range(1, max_lag + 1):
            gram = (
                products.reshape(head_rows.shape[1], -1)
                + head_rows[lag:].T @ head_rows[lag:]
            )
            sums_of_squares = (
                triangular_factor(gram[cols[lag][:, :, None], cols[lag][:, None, :]])[
                    :, -1
                ]
                ** 2
            )
            statistics[lag - 1] = (
                (n - lag)
                * sums_of_squares[:, lag + 1 : -1].sum(axis=1)
                / sums_of_squares[:, -1]
            )
        p_values = chi_square_tail(statistics, np.arange(1, max_lag + 1)[:, None])
        return np.column_stack([pairs, p_values.min(axis=0), statistics.max(axis=0)])

    names_sql = f"array({sql_literals(panel.variables)})"
    centred = panel.where(f"n >= {min_points}").centred()
    results = centred.reduce(
        compute_partial_sums,
        compute_statistics,
        ["first", "second", "p", "max_statistic"],
        context=max_lag,
    )
    return results.selectExpr(
        SERIES,
        f"{names_sql}[int(first)] AS response",
        f"{names_sql}[int(second)] AS predictor",
        "n",
        "round(p, 4) AS min_p",
        "max_statistic",
    )


def engle_granger(panel: Panel) -> DataFrame:
    """Run the Engle-Granger cointegration test on each two-variable series.

    Regresses the first variable on the second and returns the coefficients and the residuals' unit root `statistic`.
    The more negative the statistic, the stronger the evidence of cointegration. It is null for a perfect linear fit.
    """
    y, x = map(quote, panel.variables)
    ols_aggs = {
        "intercept": f"regr_intercept({y}, {x})",
        "slope": f"regr_slope({y}, {x})",
        "_fit": f"regr_r2({y}, {x})",
    }
    residual = f"IF(1 - _fit > {literal(COLLINEAR)}, {y} - intercept - slope * {x}, 0D)"
    fitted = (
        panel.where(f"n >= {MIN_TEST_POINTS}")
        .with_totals(ols_aggs)
        .derive({"_residual": residual})
    )
    return unit_root_statistics(
        replace(fitted, variables=("_residual",)), False, carry=["intercept", "slope"]
    )


def johansen(
    panel: Panel, lags: int = 5, significance: float = 0.05, min_points: int = 50
) -> DataFrame:
    """Run Johansen's trace test, without constant or trend, for each hypothesis "cointegration rank <= `max_rank`".

    Returns `eigenvalue`, `trace_statistic`, `critical_value` and `rejected` for each series and rank.
    These are null if the problem is degenerate, for example when a variable is constant.
    """
    n_vars = len(panel.variables)
    if n_vars > len(TRACE_CRITICAL_VALUES.get(significance, ())):
        raise ValueError(
            f"no critical values for {n_vars} variables at significance {significance}"
        )

    def compute_partial_sums(chunk: SeriesChunk) -> np.ndarray:
        offset = max(chunk.owned, lags + 1) - chunk.start - 1
        diffs = np.diff(chunk.values, axis=0)
        lagged_diffs = (lag_matrix(variable, offset, lags) for variable in diffs.T)
        return cross_products(
            *lagged_diffs, chunk.values[offset:-1], diffs[offset:]
        ).ravel()

    def compute_statistics(products: np.ndarray, n: int) -> np.ndarray:
        # The factor's rows for the differences end with the block explained by the levels, then the residual block.
        diff_rows = triangular_factor(products.reshape(n_vars * (lags + 2), -1))[
            -n_vars:
        ]
        ratios = np.full(n_vars, np.nan)
        if not np.isnan(diff_rows).any():
            ratios = (
                np.linalg.svdvals(
                    np.linalg.solve(
                        diff_rows[:, -n_vars:], diff_rows[:, -2 * n_vars : -n_vars]
                    )
                )
                ** 2
            )
        trace_stats = (n - lags - 1) * np.cumsum(np.log1p(ratios)[::-1])[::-1]
        return np.column_stack([np.arange(n_vars), ratios / (1 + ratios), trace_stats])

    critical_value = f"array({sql_literals(TRACE_CRITICAL_VALUES[significance])})[{n_vars - 1} - int(rank)]"
    results = panel.where(f"n >= {min_points}").reduce(
        compute_partial_sums,
        compute_statistics,
        ["rank", "eigenvalue", "trace_statistic"],
        lags + 1,
    )
    return results.selectExpr(
        SERIES,
        "int(rank) AS max_rank",
        "n",
        "eigenvalue",
        "trace_statistic",
        f"{critical_value} AS critical_value",
        f"trace_statistic > {critical_value} AS rejected",
    )
