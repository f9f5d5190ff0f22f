"""Seasonality analysis: autocorrelations and classical decomposition into trend, seasonal and residual components."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lead

from larkspur.functions.quoting import literal
from larkspur.series.panel import SERIES, TIME, Panel, SeriesChunk

NORMAL_QUANTILE_95 = 1.959964

# SQL template for removing one component from another, per model type.
_REMOVE_COMPONENT_SQL = {
    "additive": "({} - {})",
    "multiplicative": "try_divide({}, {})",
}


def correlogram(panel: Panel, max_lag: int = 24) -> DataFrame:
    """Compute `acf` and `pacf` with 95% confidence bands per series and `lag_order`, up to half the series length.

    The autocorrelation uses the mean of the whole series, and its band uses Bartlett's formula. The partial
    autocorrelation solves the Yule-Walker equations. Constant series produce no rows.
    """

    def sum_lagged_products(chunk: SeriesChunk) -> np.ndarray:
        values = chunk.values[:, 0]
        offset = chunk.owned - chunk.start
        padded = np.concatenate([np.zeros(max_lag - offset), values])
        return np.correlate(padded, values[offset:])[::-1]

    def compute_correlations(products: np.ndarray, n: int) -> np.ndarray:
        if products[0] == 0:
            return np.zeros(0)
        acf = products[1 : min(max_lag, n // 2) + 1] / products[0]
        band = NORMAL_QUANTILE_95 * np.sqrt((1 + 2 * (np.cumsum(acf**2) - acf**2)) / n)
        return np.column_stack(
            [np.arange(1, len(acf) + 1), acf, band, _partial_autocorrelations(acf)]
        )

    lags = panel.centred().reduce(
        sum_lagged_products,
        compute_correlations,
        ["lag", "acf", "acf_band", "pacf"],
        context=max_lag,
    )
    pacf_band = f"{literal(NORMAL_QUANTILE_95)} / sqrt(n) AS pacf_band"
    return lags.selectExpr(
        SERIES, "int(lag) AS lag_order", "n", "acf", "acf_band", "pacf", pacf_band
    )


def seasonal_decompose(
    panel: Panel, period: int, models: Sequence[str] = tuple(_REMOVE_COMPONENT_SQL)
) -> DataFrame:
    """Decompose each `observed` value into `trend`, `seasonal` and `residual` components for each `model`.

    The trend is the centred moving average over one period, with half weights at the ends if the period is even.
    The seasonal component is the mean detrended value at each phase, normalized over the period. Series shorter
    than two periods produce no rows, and the multiplicative model applies only to strictly positive series.
    """
    value, half_window = panel.value, period // 2

    def compute_trend(window: WindowSpec) -> dict[str, Column]:
        total = F.sum(value).over(window.rowsBetween(-half_window, half_window))
        endpoint_sum = lag(value, half_window).over(window) + lead(
            value, half_window
        ).over(window)
        return {"trend": (total - endpoint_sum * (0.0 if period % 2 else 0.5)) / period}

    eligible = panel.where(f"n >= {2 * period}").with_totals(
        {"_least": f"min({value})"}
    )
    detrended = {
        f"_{model}": _REMOVE_COMPONENT_SQL[model].format(value, "trend")
        for model in models
    }
    points = eligible.with_frames(half_window, half_window, compute_trend).derive(
        {"_phase": f"(t - 1) % {period}", **detrended}
    )
    with_phase_means = points.with_totals(
        {f"{name}_phase": f"avg({name})" for name in detrended}, within=["_phase"]
    )
    period_means = {
        f"{name}_level": f"avg(IF(t <= {period}, {name}_phase, NULL))"
        for name in detrended
    }

    def build_components_sql(model: str) -> str:
        seasonal = _REMOVE_COMPONENT_SQL[model].format(
            f"_{model}_phase", f"_{model}_level"
        )
        residual = _REMOVE_COMPONENT_SQL[model].format(f"_{model}", seasonal)
        return f"struct('{model}' AS model, {seasonal} AS seasonal, {residual} AS residual)"

    return (
        with_phase_means.with_totals(period_means)
        .rows()
        .selectExpr(
            "*", f"inline(array({', '.join(map(build_components_sql, models))}))"
        )
        .where("model = 'additive' OR _least > 0")
        .selectExpr(
            SERIES,
            "model",
            TIME,
            f"{value} AS observed",
            "trend",
            "seasonal",
            "residual",
        )
    )


def _partial_autocorrelations(acf: np.ndarray) -> np.ndarray:
    """Compute partial autocorrelations with the Durbin-Levinson recursion. `acf` starts at lag 1."""
    pacf = np.empty(len(acf))
    coefficients = np.zeros(0)
    error_variance = 1.0
    for k, correlation in enumerate(acf):
        pacf[k] = (correlation - coefficients @ acf[:k][::-1]) / error_variance
        coefficients = np.append(coefficients - pacf[k] * coefficients[::-1], pacf[k])
        error_variance *= 1 - pacf[k] ** 2
    return pacf
