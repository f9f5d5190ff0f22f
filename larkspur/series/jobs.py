"""Jobs over the meter readings in a data directory. Each meter is one series with `demand`, `supply` and `price`."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from larkspur.operators.custom import Metric
from larkspur.operators.reshape import unpivot
from larkspur.plans.bounded import inline_table
from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import new_scratch_path, materialize
from larkspur.series import (
    folds,
    relations,
    seasonality,
    stationarity,
    validation,
    windows,
)
from larkspur.series.autoregression import backtest_autoregression
from larkspur.series.backtest import ERROR_MEASURES, compare_forecasts, forecast_frame
from larkspur.series.panel import SERIES, TIME, Panel
from larkspur.series.recurrence import ADDITIVE, MULTIPLICATIVE, ModelComponents
from larkspur.series.smoothing import (
    SMOOTHING_PARAMS,
    SmoothingModel,
    compare_models,
    smooth,
    smoothing_grid_search,
)
from larkspur.sources.tables import load_table, write_table
from larkspur.stats.ranks import pair_association

SERIES_VARIABLES = ("demand", "supply", "price")
HOURS_PER_DAY = 24
DAILY_SEASON = ModelComponents(ADDITIVE, ADDITIVE, HOURS_PER_DAY)

LEVEL_ONLY = SmoothingModel(alpha=0.3)
LINEAR_TREND = SmoothingModel(ModelComponents(ADDITIVE), alpha=0.3, beta=0.1)
WEIGHT_GRID = {
    "alphas": (0.2, 0.5, 0.8),
    "betas": (0.01, 0.1),
    "gammas": (0.05, 0.2),
    "phis": (0.9, 1.0),
}
SEASONAL_MODELS = tuple(
    SmoothingModel(
        ModelComponents(trend, season, period), alpha=0.3, beta=0.05, gamma=0.2
    )
    for period, trend, season in product(
        (HOURS_PER_DAY // 2, HOURS_PER_DAY),
        (ADDITIVE, MULTIPLICATIVE),
        (ADDITIVE, MULTIPLICATIVE),
    )
)
FOLD_SCHEMES = {
    "blocked": folds.blocked_folds,
    "gapped": partial(folds.blocked_folds, gap=3),
    "sliding": partial(folds.sliding_folds, gap=2),
}

_HOUR_START_EXPR = f"{TIME} AS hour_start"


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "series_readings")


def _load_demand(spark: SparkSession, data_dir: str) -> Panel:
    return Panel.from_readings(_load_readings(spark, data_dir), "demand")


def _load_hourly_demand(spark: SparkSession, data_dir: str) -> Panel:
    """Load hourly demand for the series that cover at least two days."""
    return Panel.hourly(_load_readings(spark, data_dir), "demand").where(
        f"n >= {2 * HOURS_PER_DAY}"
    )


def _split_demand_series(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    split: Callable[[Panel], DataFrame],
) -> DataFrame:
    """Split the demand series into folds, and list those too short to split in the `too_short` table."""
    readings = _load_readings(spark, data_dir)
    points = split(Panel.from_readings(readings, "demand").map(materialize))
    write_table(
        folds.find_unsplit_series(readings, points),
        f"{output or new_scratch_path(spark, 'folds')}/too_short",
    )
    return points


def series_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag and lead values, differences at lags 1 and 24, and expanding-window statistics to each reading."""
    shifts = {"previous_demand": 1, "next_demand": -1}
    diff_lags = {"diff_1": 1, "diff_24": HOURS_PER_DAY}
    panel = windows.with_differences(
        windows.with_expanding_stats(_load_demand(spark, data_dir)), diff_lags, shifts
    )
    running_cols = ("running_sum", "running_mean", "running_std")
    return panel.rows().select(
        SERIES, TIME, "t", "demand", *shifts, *diff_lags, *running_cols
    )


def series_moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a trailing 24-reading moving average with error bands for each series."""
    points = windows.with_moving_average_bands(
        _load_demand(spark, data_dir), HOURS_PER_DAY
    ).rows()
    return points.select(
        SERIES, TIME, "demand", "moving_mean", "lower_band", "upper_band"
    )


def series_delay_embedding(
    spark: SparkSession, data_dir: str, n_lags: int = 6, horizon: int = 2
) -> DataFrame:
    """Reshape each series into rows of lag features and future targets for a regression model."""
    panel = windows.delay_embedding(_load_demand(spark, data_dir), n_lags, horizon)
    return panel.rows().select(SERIES, TIME, *panel.variables)


def series_lag_model_validation(
    spark: SparkSession,
    data_dir: str,
    regressor: validation.Regressor = validation.least_squares,
    schemes: Mapping[str, Callable[[Panel, int], DataFrame]] = FOLD_SCHEMES,
) -> DataFrame:
    """Cross-validate one model predicting the next two readings from six lags, per split scheme and on a holdout."""
    panel = windows.delay_embedding(_load_demand(spark, data_dir), n_lags=6, horizon=2)
    return validation.cross_validate(
        panel, panel.variables[:6], panel.variables[6:], schemes, regressor=regressor
    )


def series_correlogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each series up to lag 24."""
    return seasonality.correlogram(_load_demand(spark, data_dir), HOURS_PER_DAY)


def series_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each hourly series into trend, daily seasonality and residual, additively and multiplicatively."""
    return seasonality.seasonal_decompose(
        _load_hourly_demand(spark, data_dir), HOURS_PER_DAY
    ).withColumnRenamed(TIME, "hour_start")


def series_adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for stationarity with the augmented Dickey-Fuller test."""
    results = stationarity.adf_test(_load_demand(spark, data_dir))
    return results.select(SERIES, "n", "n_lags", "statistic", "p_value", "stationary")


def series_integration_report(
    spark: SparkSession, data_dir: str, significance: float = 0.05
) -> DataFrame:
    """Report the order of integration of each meter's variables, with all stationarity test results."""
    long_df = unpivot(_load_readings(spark, data_dir), [SERIES, TIME], SERIES_VARIABLES)
    key = struct(SERIES, "column_name").cast(
        f"struct<{SERIES}: long, variable: string>"
    )
    keyed_df = long_df.withColumn("key", key)
    results = stationarity.integration_orders(
        Panel.from_readings(keyed_df, "value", series="key"), 2, significance
    )
    critical_exprs = (
        f"round(critical_{level}, 3) AS critical_{level}" for level in (1, 5, 10)
    )
    output_cols = (
        "diff_order",
        "n",
        "n_lags",
        "n_obs",
        "statistic",
        "p_value",
        *critical_exprs,
        "stationary",
        "needed_order",
    )
    return results.selectExpr(f"{SERIES}.*", *output_cols)


def series_make_stationary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find the smallest lag whose differences are stationary, and write the differences to the `differenced` table."""
    demand = _load_demand(spark, data_dir)
    lags = materialize(stationarity.find_stationary_lags(demand))
    write_table(
        stationarity.difference_at_lags(demand, lags),
        f"{output or new_scratch_path(spark, 'stationary')}/differenced",
    )
    return lags


def series_heteroskedasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three heteroskedasticity tests on each series."""
    return stationarity.heteroskedasticity_tests(_load_demand(spark, data_dir))


def series_pair_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise linear and rank correlations between each meter's variables."""
    return pair_association(
        _load_readings(spark, data_dir), [SERIES], SERIES_VARIABLES, distinct_on=[TIME]
    )


def series_granger_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise Granger causality tests on each meter's variables."""
    return relations.granger_matrix(
        Panel.from_readings(_load_readings(spark, data_dir), *SERIES_VARIABLES)
    )


def series_engle_granger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Engle-Granger cointegration test on each meter's demand and supply."""
    return relations.engle_granger(
        Panel.from_readings(_load_readings(spark, data_dir), "demand", "supply")
    )


def series_johansen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Johansen test for the cointegration rank of each meter's three variables."""
    return relations.johansen(
        Panel.from_readings(_load_readings(spark, data_dir), *SERIES_VARIABLES)
    )


def series_simple_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply simple exponential smoothing to each series and produce a flat 24-step forecast."""
    fitted = smooth(
        _load_demand(spark, data_dir), {"simple": LEVEL_ONLY}, steps=HOURS_PER_DAY
    )
    return fitted.select(SERIES, TIME, "kind", "actual", "estimate")


def series_holt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Holt's linear, damped and exponential trend models to each series, and forecast 24 steps with each."""
    models = {
        "linear": LINEAR_TREND,
        "damped": SmoothingModel(
            ModelComponents(ADDITIVE), alpha=0.3, beta=0.1, phi=0.9
        ),
        "growth": SmoothingModel(ModelComponents(MULTIPLICATIVE), alpha=0.3, beta=0.1),
    }
    fitted = smooth(_load_demand(spark, data_dir), models, steps=HOURS_PER_DAY)
    return fitted.select(SERIES, "model", TIME, "kind", "actual", "estimate")


def series_estimated_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 24 steps with simple and damped-trend smoothing, estimating the smoothing weights per series."""
    models = {
        "simple": SmoothingModel(),
        "damped": SmoothingModel(ModelComponents(ADDITIVE)),
    }
    forecasts = smooth(
        _load_demand(spark, data_dir), models, steps=HOURS_PER_DAY
    ).where("kind = 'forecast'")
    return forecasts.selectExpr(
        SERIES, "model", "step", TIME, "estimate AS forecast", "alpha", "beta", "phi"
    )


def series_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Holt-Winters model with daily seasonality to each hourly series, and forecast the next day."""
    model = SmoothingModel(DAILY_SEASON, alpha=0.3, beta=0.05, gamma=0.2)
    fitted = smooth(
        _load_hourly_demand(spark, data_dir), {"seasonal": model}, steps=HOURS_PER_DAY
    )
    return fitted.selectExpr(SERIES, _HOUR_START_EXPR, "kind", "actual", "estimate")


def series_smoothing_grid(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, Sequence[float]] = WEIGHT_GRID,
) -> DataFrame:
    """Grid-search the seasonal smoothing weights for each hourly series, and flag the best combination."""
    scores = smoothing_grid_search(
        _load_hourly_demand(spark, data_dir), [DAILY_SEASON], **weights
    )
    return scores.select(SERIES, *SMOOTHING_PARAMS, "rmse", "best")


def series_seasonal_model_choice(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[SmoothingModel] = SEASONAL_MODELS,
    box_cox: bool = False,
) -> DataFrame:
    """Forecast one day per hourly series with each period, trend type and seasonality type, and flag the best fit."""
    models_by_name = {str(index): model for index, model in enumerate(models)}
    spec_rows = [
        (name, model.form.period, model.form.trend, model.form.season)
        for name, model in models_by_name.items()
    ]
    specs_df = inline_table(
        spark,
        spec_rows,
        "model string, period int, trend_type string, season_type string",
    )
    forecasts = join_lookup(
        compare_models(
            _load_hourly_demand(spark, data_dir), models_by_name, HOURS_PER_DAY, box_cox
        ),
        specs_df,
        ["model"],
    )
    return forecasts.selectExpr(
        SERIES,
        *specs_df.columns[1:],
        "step",
        _HOUR_START_EXPR,
        "forecast",
        "rmse",
        "best",
    )


def series_multivariate_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    variables: Sequence[str] = SERIES_VARIABLES,
    n_lags: int = 5,
    order: int = 1,
) -> DataFrame:
    """Forecast the last 30% of each series by vector autoregression on its differences, and score each variable.

    The `forecasts` table holds the training values, test values and forecasts in long format, labelled by `kind`.
    """
    panel = (
        Panel.from_readings(_load_readings(spark, data_dir), *variables)
        .where("n >= 50")
        .map(materialize)
    )
    forecasts = materialize(
        backtest_autoregression(panel, n_lags, order, test_share=0.3)
    )
    actuals = unpivot(
        folds.holdout_split(panel, 0.3), [SERIES, TIME, "role"], variables
    )
    combined_df = forecasts.selectExpr(
        SERIES, TIME, "'forecast' AS kind", "variable", "forecast AS value"
    ).union(actuals)
    write_table(
        combined_df, f"{output or new_scratch_path(spark, 'multivariate')}/forecasts"
    )
    smape = ERROR_MEASURES["smape"](col("actual"), col("forecast")).alias("smape")
    return join_lookup(
        forecasts,
        forecasts.groupBy(SERIES, "variable").agg(smape),
        [SERIES, "variable"],
    )


def series_auto_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day of each positive hourly series, estimating its Box-Cox transform and smoothing weights."""
    fitted = smooth(
        _load_hourly_demand(spark, data_dir),
        {ADDITIVE: SmoothingModel(DAILY_SEASON)},
        steps=HOURS_PER_DAY,
        box_cox=True,
    )
    forecasts = fitted.where("kind = 'forecast'")
    return forecasts.selectExpr(
        SERIES,
        "step",
        _HOUR_START_EXPR,
        "estimate AS forecast",
        "box_cox",
        "model AS season_type",
        *SMOOTHING_PARAMS,
    )


def series_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    further_errors: Mapping[str, Metric] | None = None,
) -> DataFrame:
    """Backtest and rank three models on the last 30% of each hourly series, and write the `forecasts` table."""
    models = {"holt": LINEAR_TREND, "simple": LEVEL_ONLY}
    forecasts = forecast_frame(
        _load_hourly_demand(spark, data_dir),
        models,
        test_share=0.3,
        seasonal_period=HOURS_PER_DAY,
    )
    return compare_forecasts(
        write_table(
            forecasts, f"{output or new_scratch_path(spark, 'backtest')}/forecasts"
        ),
        further_errors,
    )


def series_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the last 30% of each series as test data and the rest as training data."""
    return folds.holdout_split(_load_demand(spark, data_dir), 0.3).select(
        SERIES, TIME, "place", "role"
    )


def series_blocked_folds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each series into five test blocks, excluding three readings on each side from training."""
    points = _split_demand_series(
        spark,
        data_dir,
        output,
        lambda panel: folds.blocked_folds(panel, n_folds=5, gap=3),
    )
    return points.select(SERIES, "fold", TIME, "place", "role")


def series_sliding_folds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create five sliding-window folds per series, with a two-reading gap between the train and test windows."""
    points = _split_demand_series(
        spark,
        data_dir,
        output,
        lambda panel: folds.sliding_folds(panel, n_folds=5, gap=2),
    )
    return points.select(SERIES, "fold", TIME, "place", "role")


def series_purged_folds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each series into five random test sets, excluding readings adjacent to a test reading from training."""
    points = _split_demand_series(
        spark,
        data_dir,
        output,
        lambda panel: folds.purged_folds(panel, n_folds=5, gap=1),
    )
    return points.select(SERIES, "fold", TIME, "place", "n_test", "role")


def series_random_origin_folds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample five forecast origins per series, summarise their windows and write the labelled readings to `points`."""
    output = output or new_scratch_path(spark, "folds")
    readings = _load_readings(spark, data_dir)
    points = folds.random_origin_folds(
        Panel.from_readings(readings, "demand"), n_folds=5, gap=2
    )
    saved_points = write_table(points, f"{output}/points")
    write_table(
        folds.find_unsplit_series(readings, saved_points), f"{output}/too_short"
    )
    return folds.fold_windows(saved_points)
