"""Forecast evaluation on a holdout period at the end of each series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, size, sqrt, try_divide

from larkspur.functions.quoting import quote
from larkspur.operators.custom import Metric
from larkspur.operators.sets import union_all
from larkspur.plans.workspace import materialize
from larkspur.series.folds import holdout_size, holdout_split
from larkspur.series.panel import SERIES, TIME, Panel
from larkspur.series.smoothing import RMSE_TOLERANCE, SmoothingModel, smooth

# `mape` is a fraction and `smape` a percentage from 0 to 200. Terms with a zero denominator are skipped.
ERROR_MEASURES: Mapping[str, Metric] = {
    "mae": lambda actual, forecast: avg(F.abs(actual - forecast)),
    "mse": lambda actual, forecast: avg((actual - forecast) ** 2),
    "rmse": lambda actual, forecast: sqrt(avg((actual - forecast) ** 2)),
    "mape": lambda actual, forecast: avg(F.abs(try_divide(actual - forecast, actual))),
    "smape": lambda actual, forecast: F.round(
        avg(
            try_divide(200 * F.abs(actual - forecast), F.abs(actual) + F.abs(forecast))
        ),
        2,
    ),
}


def forecast_frame(
    panel: Panel,
    models: Mapping[str, SmoothingModel],
    test_share: float = 0.3,
    seasonal_period: int | None = None,
) -> DataFrame:
    """Hold out the end of each evenly spaced series and forecast it from the training data.

    The result is in long format: one `value` per `ts` and `kind` ('train', 'test' or 'forecast'), and per `model` for
    forecasts. Setting `seasonal_period` adds a seasonal naive baseline, 'seasonal', that repeats the last period.
    """
    panel = panel.map(materialize)
    train_panel = panel.derive({"n_test": holdout_size(test_share)}).head("n - n_test")
    fitted = smooth(train_panel, models, steps="n_test")
    parts = [
        holdout_split(panel, test_share).selectExpr(
            SERIES, TIME, "role AS kind", f"{panel.value} AS value"
        ),
        fitted.where("kind = 'forecast'").selectExpr(
            SERIES, TIME, "kind", "model", "estimate AS value"
        ),
    ]
    if seasonal_period:
        parts.append(_seasonal_naive_forecast(train_panel, seasonal_period))
    return union_all(parts)


def forecast_errors(
    df: DataFrame,
    keys: Sequence[str],
    actual_col: str,
    forecast_col: str,
    extra_metrics: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Compute `n_test`, the `ERROR_MEASURES` and any `extra_metrics` for each group."""
    metric_args = col(quote(actual_col)), col(quote(forecast_col))
    agg_exprs = (
        metric(*metric_args).alias(name)
        for name, metric in {**ERROR_MEASURES, **(extra_metrics or {})}.items()
    )
    return df.groupBy(*map(quote, keys)).agg(count("*").alias("n_test"), *agg_exprs)


def compare_forecasts(
    df: DataFrame, extra_metrics: Mapping[str, Metric] | None = None
) -> DataFrame:
    """Evaluate each model in a `forecast_frame` result against the test values at matching timestamps.

    `place` is the model's RMSE rank within its series.
    """
    actuals = df.where("kind = 'test'").selectExpr(SERIES, TIME, "value AS actual")
    joined = df.where("kind = 'forecast'").join(actuals, [SERIES, TIME])
    errors = forecast_errors(
        joined, [SERIES, "model"], "actual", "value", extra_metrics
    )
    with_series_rmses = errors.withColumn(
        "_rivals", collect_list("rmse").over(Window.partitionBy(SERIES))
    )
    lower_rmses = F.filter(
        "_rivals", lambda other_rmse: other_rmse < col("rmse") - RMSE_TOLERANCE
    )
    return with_series_rmses.withColumn("place", size(lower_rmses) + 1).drop("_rivals")


def _seasonal_naive_forecast(train_panel: Panel, period: int) -> DataFrame:
    agg_exprs = {"_first": f"min({TIME})", "_second": f"min(IF(t = 2, {TIME}, NULL))"}
    last_period = (
        train_panel.with_totals(agg_exprs)
        .where(f"t > n - {period}")
        .derive({"_times": f"(n + n_test - t) div {period}"})
    )
    repeated = last_period.groups.repeated("_times").rows()
    return repeated.selectExpr(
        SERIES,
        f"{TIME} + (_second - _first) * (copy * {period}) AS {TIME}",
        "'forecast' AS kind",
        "'seasonal' AS model",
        f"{train_panel.value} AS value",
    )
