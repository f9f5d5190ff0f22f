"""Lags, differences, and expanding and rolling statistics, all evaluated in the JVM."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, when

from larkspur.functions.quoting import literal, quote
from larkspur.operators.aggregation import aggregate
from larkspur.plans.lookup import join_lookup
from larkspur.series.panel import SERIES, TIME, Panel


def with_lags(panel: Panel, lags: Mapping[str, int]) -> Panel:
    """Add a lagged value column for each name and lag in `lags`. A negative lag is a lead."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(panel.value, lag).over(window) for name, lag in lags.items()
        }

    return panel.with_frames(
        max(0, *lags.values()), -min(0, *lags.values()), build_lag_columns
    )


def with_differences(
    panel: Panel, lags: Mapping[str, int], extra_lags: Mapping[str, int] | None = None
) -> Panel:
    """Add a column x[t] - x[t - lag] for each entry in `lags`, and any undifferenced `extra_lags` in the same pass."""
    lagged = with_lags(panel, {**(extra_lags or {}), **lags})
    return lagged.derive({name: f"{panel.value} - {quote(name)}" for name in lags})


def with_expanding_stats(panel: Panel) -> Panel:
    """Add `running_sum`, `running_mean` and the sample standard deviation `running_std` over an expanding window."""
    # Subtracting the first value keeps the sum of squares accurate, and exactly 0 while the series is constant.
    shifted_value = f"({panel.value} - _first)"
    sums = {
        "running_sum": panel.value,
        "_shifts": shifted_value,
        "_squares": f"{shifted_value} * {shifted_value}",
    }
    statistics = {
        "running_mean": "running_sum / t",
        "running_std": "sqrt(try_divide(greatest(_squares - _shifts * _shifts / t, 0D), t - 1))",
    }
    with_first_value = panel.with_totals(
        {"_first": f"max(IF(t = 1, {panel.value}, NULL))"}
    )
    with_stats = with_first_value.with_running_totals(sums).derive(statistics)
    return with_stats.map(lambda df: df.drop("_first", "_shifts", "_squares"))


def with_moving_average(panel: Panel, window_size: int) -> Panel:
    """Add `moving_mean`, the mean of the last `window_size` points, which is null until the window is full."""

    def build_moving_mean(window: WindowSpec) -> dict[str, Column]:
        mean = avg(panel.value).over(window.rowsBetween(1 - window_size, 0))
        return {"moving_mean": when(col("t") >= window_size, mean)}

    return panel.with_frames(window_size - 1, 0, build_moving_mean)


def with_moving_average_bands(
    panel: Panel, window_size: int, scale: float = 1.96
) -> Panel:
    """Add `moving_mean` and the `lower_band` and `upper_band` around it.

    A series' half-width is the mean absolute residual plus `scale` population standard deviations of the residuals,
    computed over the points after the first full window.
    """
    residual = f"IF(t > {window_size}, {panel.value} - moving_mean, NULL)"
    error_aggs = {
        "_error": f"avg(abs({residual}))",
        "_deviation": f"stddev_pop({residual})",
    }
    half_width = f"(_error + {literal(scale)} * _deviation)"
    bands = {
        "lower_band": f"moving_mean - {half_width}",
        "upper_band": f"moving_mean + {half_width}",
    }
    return (
        with_moving_average(panel, window_size)
        .with_totals(error_aggs)
        .derive(bands)
        .map(lambda df: df.drop(*error_aggs))
    )


def delay_embedding(panel: Panel, n_lags: int, horizon: int) -> Panel:
    """Build lag features and targets for supervised learning at each point with enough past and future values.

    `lag_0` is the value just before `ts` and higher lags go further back. `ahead_1` is the value at `ts`.
    """
    if n_lags < 1 or horizon < 1:
        raise ValueError("n_lags and horizon must be at least 1")
    feature_lags = {f"lag_{lag}": lag + 1 for lag in reversed(range(n_lags))}
    target_lags = {f"ahead_{step}": 1 - step for step in range(1, horizon + 1)}
    points = with_lags(panel, feature_lags | target_lags).where(
        f"t > {n_lags} AND t + {horizon - 1} <= n"
    )
    reindexed = points.derive(
        {"t": f"t - {n_lags}", "n": f"n - {n_lags + horizon - 1}"}
    )
    return replace(reindexed, variables=(*feature_lags, *target_lags))


def invert_difference(training: Panel, differences: Panel, order: int = 1) -> DataFrame:
    """Reconstruct the `level` from forecast first or second differences, starting from the last training values."""
    if order not in (1, 2):
        raise ValueError("only first and second differences can be inverted")
    last_value_aggs = {
        "_last": f"max(IF(t = n, {training.value}, NULL))",
        "_before_last": f"max(IF(t = n - 1, {training.value}, NULL))",
    }
    last_values = aggregate(
        training.rows().where("t >= n - 1"), [SERIES], last_value_aggs
    )
    summed = differences.with_running_totals({"_once": differences.value})
    level = "_last + _once"
    if order == 2:
        summed = summed.with_running_totals({"_twice": "_once"})
        level = "_last + t * (_last - _before_last) + _twice"
    return join_lookup(summed.rows(), last_values, [SERIES]).selectExpr(
        SERIES, TIME, differences.value, f"{level} AS level"
    )
