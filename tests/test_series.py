from datetime import datetime, timedelta
from itertools import permutations, product
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from larkspur.learning.regression import Ridge
from larkspur.operators.custom import mean_of
from larkspur.plans.bounded import inline_table
from larkspur.plans.workspace import materialize
from larkspur.series import folds, jobs, stationarity, validation
from larkspur.series.backtest import forecast_errors
from larkspur.series.estimation import estimate_over_stretches
from larkspur.series.panel import Panel
from larkspur.series.recurrence import ADDITIVE, MULTIPLICATIVE, ModelComponents
from larkspur.series.seasonality import seasonal_decompose
from larkspur.series.smoothing import SmoothingModel, smooth
from larkspur.series.windows import invert_difference
from larkspur.sources.tables import load_table, read_table
from tests import series_by_hand as by_hand
from tests.support import assert_rows, get_physical_plan, collect_rows

START = datetime(2024, 1, 1, 5)


def generate_meters() -> dict[int, np.ndarray]:
    """Generate demand, supply and price per meter: seasonal, random walk, stationary, heteroskedastic and edge cases."""
    rng = np.random.default_rng(3)
    demands = {
        1: 100
        + 0.05 * np.arange(1300)
        + 20 * np.sin(np.arange(1300) * np.pi / 12)
        + rng.normal(size=1300),
        2: 500 + rng.normal(size=170).cumsum(),
        3: rng.normal(size=61),
        4: 50 + rng.normal(size=121) * np.linspace(0.1, 9, 121),
        5: rng.normal(size=33),
    }
    meters = {
        key: np.column_stack(
            [
                x,
                np.roll(x, 2) + rng.normal(size=len(x)),
                30 + rng.normal(size=len(x)).cumsum(),
            ]
        )
        for key, x in demands.items()
    }
    return meters | {
        6: np.full((60, 3), 0.1),
        7: np.array([[1.0, 2, 3], [2, 1, 5]]),
        8: np.ones((1, 3)),
    }


METERS = generate_meters()
NON_DEGENERATE_METERS = {key: METERS[key] for key in range(1, 6)}


@pytest.fixture(scope="module")
def meter_data(tmp_path_factory) -> str:
    """Write shuffled meter readings, including duplicates and nulls, to Parquet and return the directory."""
    rows = [
        (key, START + timedelta(hours=t), *point)
        for key, points in METERS.items()
        for t, point in enumerate(points)
    ]
    null_rows = [
        (key, START + timedelta(minutes=30), None, None, None) for key in (1, 3, 9)
    ]
    readings = pd.DataFrame(
        rows + rows[::7] + null_rows,
        columns=["series_id", "ts", *jobs.SERIES_VARIABLES],
    )
    data_dir = tmp_path_factory.mktemp("meters")
    readings.sample(frac=1, random_state=0).to_parquet(
        data_dir / "series_readings.parquet", index=False, coerce_timestamps="us"
    )
    return str(data_dir)


def make_panel(spark, values, first_hour=0) -> Panel:
    rows = [
        ("s", START + timedelta(hours=first_hour + t), float(x))
        for t, x in enumerate(values)
    ]
    return Panel.from_readings(
        inline_table(spark, rows, "meter string, at timestamp_ntz, x double"),
        "x",
        series="meter",
        time="at",
    )


def test_short_series_are_shuffled_once(spark, meter_data):
    for job in (
        jobs.series_running_stats,
        jobs.series_seasonal_decompose,
        jobs.series_adf_test,
        jobs.series_holt,
    ):
        assert get_physical_plan(job(spark, meter_data)).count("Exchange") == 1


def test_correlogram(spark, meter_data, any_size):
    expected = [
        (key, *row)
        for key in (*NON_DEGENERATE_METERS, 7)
        for row in by_hand.correlogram(METERS[key][:, 0])
    ]
    assert_rows(jobs.series_correlogram(spark, meter_data), expected)


def test_dickey_fuller(spark, meter_data, any_size):
    expected = [(key, len(METERS[key]), None, None, None, None) for key in (6, 7, 8)]
    for key, points in NON_DEGENERATE_METERS.items():
        lags, statistic = by_hand.dickey_fuller(points[:, 0])
        p_value = round(stationarity.adf_p_value(statistic), 4)
        expected.append(
            (key, len(points), lags, statistic, p_value, bool(p_value <= 0.05))
        )
    assert_rows(jobs.series_adf_test(spark, meter_data), expected)


def test_critical_values_and_p_values_agree(spark):
    result = stationarity.adf_test(make_panel(spark, METERS[1][:, 0])).first()
    p_values = [
        stationarity.adf_p_value(result[f"critical_{level}"]) for level in (1, 5, 10)
    ]
    assert p_values == pytest.approx([0.01, 0.05, 0.1], abs=0.001)
    assert (stationarity.adf_p_value(-19), stationarity.adf_p_value(3)) == (0, 1)


def test_linear_series_has_null_test_statistics(spark):
    linear_panel = make_panel(spark, 1000 + 0.1 * np.arange(80))
    assert stationarity.adf_test(linear_panel).first().statistic is None
    assert {
        row.statistic
        for row in stationarity.heteroskedasticity_tests(linear_panel).collect()
    } == {None}


def test_make_stationary_stores_first_stationary_difference(
    spark, meter_data, any_size, tmp_path
):
    expected = [(key, len(METERS[key]), None, None) for key in (6, 7, 8)]
    expected_stored = []
    for key, points in NON_DEGENERATE_METERS.items():
        x = points[:, 0]
        candidates = [x, *(x[lag:] - x[:-lag] for lag in range(1, 11))]
        adf_results = [
            (lag, by_hand.dickey_fuller(z)[1])
            for lag, z in enumerate(candidates)
            if len(z) >= 30
        ]
        lag, statistic = next(
            (result for result in adf_results if result[1] < -2.8616), (None, None)
        )
        expected.append((key, len(x), lag, statistic))
        if lag is not None:
            expected_stored += [
                (key, START + timedelta(hours=lag + t), lag, z)
                for t, z in enumerate(candidates[lag])
            ]
    assert_rows(jobs.series_make_stationary(spark, meter_data, str(tmp_path)), expected)
    assert_rows(read_table(spark, str(tmp_path / "differenced")), expected_stored)


def test_heteroskedasticity(spark, meter_data, any_size):
    expected = [
        (key, *row)
        for key, points in NON_DEGENERATE_METERS.items()
        for row in by_hand.heteroskedasticity_tests(points[:, 0])
    ]
    expected += [
        (6, name, 60, None, None)
        for name in ("breusch_pagan", "white", "goldfeld_quandt")
    ]
    assert_rows(jobs.series_heteroskedasticity(spark, meter_data), expected)


def test_granger(spark, meter_data, any_size):
    expected = [
        (
            key,
            first,
            second,
            len(points),
            *(
                by_hand.granger(points[:, i], points[:, j])
                if key != 6
                else (None, None)
            ),
        )
        for key, points in METERS.items()
        for (i, first), (j, second) in permutations(enumerate(jobs.SERIES_VARIABLES), 2)
        if len(points) >= 50
    ]
    assert_rows(jobs.series_granger_matrix(spark, meter_data), expected)


def test_engle_granger(spark, meter_data, any_size):
    expected = [(6, 60, None, None, None, None)]
    for key, points in NON_DEGENERATE_METERS.items():
        coefficients, residuals = by_hand.regress(
            points[:, 0], np.ones(len(points)), points[:, 1]
        )
        expected.append(
            (
                key,
                len(points),
                *coefficients,
                *by_hand.dickey_fuller(residuals, constant=False),
            )
        )
    assert_rows(jobs.series_engle_granger(spark, meter_data), expected)


def test_johansen(spark, meter_data, any_size):
    critical_values = (24.2761, 12.3212, 4.1296)
    expected = [
        (6, rank, 60, None, None, critical_values[rank], None) for rank in range(3)
    ]
    for key in range(1, 5):
        for rank, (eigenvalue, trace) in enumerate(by_hand.johansen(METERS[key])):
            expected.append(
                (
                    key,
                    rank,
                    len(METERS[key]),
                    eigenvalue,
                    trace,
                    critical_values[rank],
                    bool(trace > critical_values[rank]),
                )
            )
    assert_rows(jobs.series_johansen(spark, meter_data), expected)


def test_holt_winters(spark, meter_data, any_size):
    expected = []
    for key, points in METERS.items():
        x = points[:, 0]
        for t, estimate in enumerate(
            by_hand.holt_winters(x, 0.3, 0.05, 0.2, 1.0) if len(x) >= 48 else ()
        ):
            kind_and_actual = ("fit", x[t]) if t < len(x) else ("forecast", None)
            expected.append(
                (key, START + timedelta(hours=t), *kind_and_actual, estimate)
            )
    assert_rows(jobs.series_holt_winters(spark, meter_data), expected)


@pytest.mark.parametrize("season", [ADDITIVE, MULTIPLICATIVE])
def test_distributed_seasonal_smoothing_matches_reference(spark, cluster_plans, season):
    x = METERS[1][:, 0]
    weights = (0.2, 0.1, 0.05, 0.9)
    fitted_df = smooth(
        make_panel(spark, x),
        {"m": SmoothingModel(ModelComponents(ADDITIVE, season, 24), *weights)},
        steps=24,
    )
    expected = by_hand.holt_winters(x, *weights, multiply=season == MULTIPLICATIVE)
    assert fitted_df.toPandas().sort_values("ts").estimate.to_numpy() == pytest.approx(
        expected, rel=1e-10
    )


@pytest.mark.parametrize(
    "weights",
    [(0.0, 0.0, 0.0, 1.0), (0.9, 0.9, 0.9, 1.0)],
    ids=["never forgets", "unstable"],
)
def test_long_series_pass_count_is_bounded_without_state_decay(
    spark, cluster_plans, weights
):
    x = METERS[1][:, 0]
    model = SmoothingModel(jobs.DAILY_SEASON, *weights)
    with patch(
        "larkspur.series.smoothing.materialize", wraps=materialize
    ) as materialize_spy:
        fitted = (
            smooth(make_panel(spark, x), {"m": model}, steps=100)
            .toPandas()
            .sort_values("ts")
        )
    expected = by_hand.holt_winters(x, *weights, steps=100)
    assert fitted.estimate.to_numpy() == pytest.approx(expected, rel=1e-7)
    assert materialize_spy.call_count <= 3


def test_smoothing_grid(spark, meter_data, any_size):
    grid = jobs.series_smoothing_grid(spark, meter_data).toPandas()
    assert grid.groupby("series_id").size().to_dict() == dict.fromkeys(
        (1, 2, 3, 4, 6), 24
    )
    for key, series_grid in grid.groupby("series_id"):
        x = METERS[key][:, 0]
        fits = (
            by_hand.holt_winters(x, *row, steps=0)
            for row in series_grid[["alpha", "beta", "gamma", "phi"]].to_numpy()
        )
        errors = np.array([np.sqrt(((x - fit) ** 2).mean()) for fit in fits])
        assert series_grid.rmse.to_numpy() == pytest.approx(errors, abs=1e-9)
        assert (series_grid.best == (errors <= errors.min() + 1e-6)).all()


def test_estimated_alpha_outperforms_fixed_alphas(spark):
    x = METERS[2][:, 0] + np.random.default_rng(0).normal(size=170)
    models = {
        "estimated": SmoothingModel(),
        **{str(alpha): SmoothingModel(alpha=alpha) for alpha in (0.3, 0.5, 0.7, 0.9)},
    }
    fits = smooth(make_panel(spark, x), models).toPandas()
    assert ((fits.actual - fits.estimate) ** 2).groupby(
        fits.model
    ).sum().idxmin() == "estimated"


def test_estimated_parameters_distinguish_random_walk_from_white_noise(
    spark, meter_data
):
    fits = (
        jobs.series_estimated_smoothing(spark, meter_data)
        .toPandas()
        .groupby(["model", "series_id"])
        .mean()
    )
    assert fits.alpha["simple", 3] < 0.2 < 0.8 < fits.alpha["simple", 2]
    assert (fits.loc["simple"][["beta", "phi"]] == [0, 1]).all(axis=None)
    assert fits.forecast[:, 6].to_numpy() == pytest.approx(0.1)


@pytest.mark.parametrize(
    "form",
    [
        ModelComponents(),
        ModelComponents(ADDITIVE, ADDITIVE, 4),
        ModelComponents(None, MULTIPLICATIVE, 4),
    ],
    ids=str,
)
def test_chunked_estimation_matches_whole_series_under_regime_change(
    spark, request, form
):
    rng, t = np.random.default_rng(1), np.arange(600)
    x = (
        200
        + 5 * np.sin(t * np.pi / 2)
        + np.append(rng.normal(size=450), 3 * rng.normal(size=150).cumsum())
    )

    def fit_params_and_sse():
        fits = smooth(make_panel(spark, x), {"m": SmoothingModel(form)}).toPandas()
        assert (len(fits), fits.alpha.nunique()) == (600, 1)
        return [
            *fits[["alpha", "beta", "gamma"]].iloc[0],
            ((fits.actual - fits.estimate) ** 2).sum(),
        ]

    whole_series_result = fit_params_and_sse()
    request.getfixturevalue("cluster_plans")
    assert fit_params_and_sse() == pytest.approx(
        whole_series_result, rel=0.005, abs=0.001
    )


def test_chunked_estimation_of_single_series_uses_all_cores(
    spark, cluster_plans, monkeypatch
):
    partition_counts = []

    def estimate_spy(chunks_df, forms):
        partition_counts.append(
            chunks_df.select(spark_partition_id()).distinct().count()
        )
        return estimate_over_stretches(chunks_df, forms)

    monkeypatch.setattr(
        "larkspur.series.smoothing.estimate_over_stretches", estimate_spy
    )
    assert (
        smooth(make_panel(spark, np.full(640, 7.0)), {"m": SmoothingModel()}).count()
        == 640
    )
    assert set(partition_counts) == {min(16, spark.sparkContext.defaultParallelism)}


def test_hourly_resampling_forward_fills_missing_hours(spark, any_size):
    readings = [
        (1, START + timedelta(minutes=m), x)
        for m, x in [(1, 1.0), (59, 3.0), (59, 3.0), (6000, 7.0)]
    ]
    hourly_panel = Panel.hourly(
        inline_table(spark, readings, "series_id int, ts timestamp_ntz, x double"), "x"
    )
    assert_rows(
        hourly_panel.rows(),
        [
            (1, START + timedelta(hours=t), 2.0 if t < 100 else 7.0, t + 1, 101)
            for t in range(101)
        ],
    )


def test_auto_forecast_fits_box_cox_and_extrapolates_seasonality(spark, small_data):
    hourly = (
        Panel.hourly(load_table(spark, small_data, "series_readings"), "demand")
        .rows()
        .toPandas()
        .sort_values("t")
    )
    series = {
        key: x.to_numpy()
        for key, x in hourly.groupby("series_id").demand
        if len(x) >= 48 and 0 < x.min() < x.max()
    }
    forecasts = (
        jobs.series_auto_forecast(spark, small_data).toPandas().sort_values("step")
    )
    assert set(forecasts.series_id) == set(series)
    assert np.isfinite(forecasts.forecast).all()
    assert forecasts[["alpha", "beta", "gamma"]].stack().between(0, 1).all()
    assert forecasts.phi.between(0.8, 0.995).all()
    powers = np.arange(-1.9995, 2, 0.001)[:, None]
    matches_seasonality = []
    for key, forecast in forecasts.groupby("series_id"):
        x = series[key]
        log_likelihood = (powers[:, 0] - 1) * np.log(x).sum() - len(x) / 2 * np.log(
            (x**powers / powers).var(axis=1)
        )
        assert forecast.step.tolist() == list(range(1, 25))
        assert forecast.box_cox.to_numpy() == pytest.approx(
            powers[log_likelihood.argmax(), 0], abs=0.005
        )
        acf = {row[0]: row[2] for row in by_hand.correlogram(x)}
        if acf[24] > 0.5 and acf[12] < 0:
            matches_seasonality.append(
                np.corrcoef(forecast.forecast, x[-24:])[0, 1] > 0.7
            )
    assert np.mean(matches_seasonality) >= 0.9


def test_odd_period_decomposition_uses_unweighted_moving_average(spark, any_size):
    t = np.arange(90)
    season = np.array([2.0, -3.0, 1.0])
    components = (
        seasonal_decompose(make_panel(spark, 0.5 * t + season[t % 3]), 3)
        .toPandas()
        .sort_values("ts")
    )
    assert set(components.model) == {"additive"}
    assert components.seasonal.to_numpy() == pytest.approx(season[t % 3])
    assert components.residual.fillna(9).to_numpy() == pytest.approx(
        [9, *[0] * 88, 9], abs=1e-9
    )


def test_inverting_second_differences_restores_levels(spark):
    levels_df = invert_difference(
        make_panel(spark, [7, 10, 12]), make_panel(spark, [1, 1], first_hour=3), order=2
    )
    assert_rows(levels_df.select("level"), [(15.0,), (19.0,)])


def test_forecast_errors_skip_zero_denominators_and_support_custom_metrics(spark):
    df = inline_table(
        spark,
        [("a", 100.0, 110.0), ("a", 200.0, 180.0), ("zero", 0.0, 0.0)],
        "k string, x double, f double",
    )
    errors_df = forecast_errors(
        df,
        ["k"],
        "x",
        "f",
        {"bias": mean_of(lambda actual, forecast: forecast - actual)},
    )
    assert_rows(
        errors_df,
        [
            ("a", 2, 15.0, 250.0, 250**0.5, 0.1, 10.03, -5.0),
            ("zero", 1, 0.0, 0.0, 0.0, None, None, 0.0),
        ],
    )


def test_purged_folds(spark, meter_data, any_size, tmp_path):
    points = (
        jobs.series_purged_folds(spark, meter_data, str(tmp_path))
        .toPandas()
        .sort_values("place")
    )
    assert_rows(
        read_table(spark, str(tmp_path / "too_short")).select("series_id"),
        zip([7, 8, 9]),
    )
    assert (
        (points.role == "test").groupby([points.series_id, points.place]).sum() == 1
    ).all()
    for (key, fold), rows in points.groupby(["series_id", "fold"]):
        n = len(METERS[key])
        test_mask = (rows.role == "test").to_numpy()
        assert {test_mask.sum(), *rows.n_test} == {n // 5 + (fold < n % 5)}
        assert (
            (rows.role == "gap")
            == (np.convolve(test_mask, [1, 0, 1], "same") > 0) & ~test_mask
        ).all()
        assert np.ptp(np.flatnonzero(test_mask)) >= test_mask.sum()


def test_random_origin_folds(spark, meter_data, tmp_path):
    windows = jobs.series_random_origin_folds(
        spark, meter_data, str(tmp_path)
    ).collect()
    assert len(windows) == 6 * 5
    for row in windows:
        train_span = 6 * row.n // 10 - 1
        test_span = row.n // 10 - 1
        boundaries = (
            row.origin - train_span - 1,
            row.origin - 3,
            row.origin,
            row.origin + test_span - 1,
        )
        assert train_span + 1 <= row.origin <= row.n - test_span - 2
        assert row[3:5] == (train_span - 1, test_span)
        assert row[6:] == tuple(
            START + timedelta(hours=offset) for offset in boundaries
        )
    assert read_table(spark, str(tmp_path / "points")).count() == sum(
        row.n_train + row.n_test for row in windows
    )

    single_series = Panel.from_readings(
        load_table(spark, meter_data, "series_readings").where("series_id = 1"),
        "demand",
    )
    origins = collect_rows(
        folds.random_origin_folds(single_series, gap=2)
        .select("fold", "origin")
        .distinct()
    )
    assert sorted(origins) == sorted(
        (row.fold, row.origin) for row in windows if row.series_id == 1
    )


def test_seasonal_model_selection_uses_rmse(spark, meter_data, any_size):
    expected = []
    for key, x in (
        (key, points[:, 0]) for key, points in METERS.items() if len(points) >= 48
    ):
        fits = {
            (period, trend, season): by_hand.holt_winters(
                x,
                0.3,
                0.05,
                0.2,
                1.0,
                period,
                season == MULTIPLICATIVE,
                compound=trend == MULTIPLICATIVE,
            )
            for period, trend, season in product(
                (12, 24), *[(ADDITIVE, MULTIPLICATIVE)] * 2
            )
        }
        errors = {
            model: np.sqrt(((x - fit[:-24]) ** 2).mean())
            for model, fit in fits.items()
            if len(fit)
        }
        for (model, rmse), step in product(errors.items(), range(24)):
            evaluation = (rmse, bool(rmse <= min(errors.values()) + 1e-6))
            timestamp = START + timedelta(hours=len(x) + step)
            expected.append(
                (key, *model, step + 1, timestamp, fits[model][step - 24], *evaluation)
            )
    assert_rows(jobs.series_seasonal_model_choice(spark, meter_data), expected)


def test_multiplicative_seasonality_requires_positive_level(spark, any_size):
    level_drop_panel = make_panel(spark, [1000.0] * 100 + [0.01] * 200)
    models = {
        season: SmoothingModel(ModelComponents(ADDITIVE, season, 4), 0.3, 0.05, 0.2)
        for season in (ADDITIVE, MULTIPLICATIVE)
    }
    assert_rows(
        smooth(level_drop_panel, models).groupBy("model").count(), [(ADDITIVE, 300)]
    )


def test_integration_orders(spark, meter_data, any_size):
    expected = []
    for (key, points), (column, name) in product(
        METERS.items(), enumerate(jobs.SERIES_VARIABLES)
    ):
        rows = []
        for order in range(min(3, len(points) - 29)):
            n, adf_result = len(points) - order, [None] * 8
            if key in NON_DEGENERATE_METERS:
                lags, statistic = by_hand.dickey_fuller(
                    np.diff(points[:, column], order)
                )
                n_obs = n - lags - 1
                p_value = round(stationarity.adf_p_value(statistic), 4)
                critical_values = (
                    -3.43035 - 6.5393 / n_obs - 16.786 / n_obs**2 - 79.433 / n_obs**3,
                    -2.86154 - 2.8903 / n_obs - 4.234 / n_obs**2 - 40.04 / n_obs**3,
                    -2.56677 - 1.5384 / n_obs - 2.809 / n_obs**2,
                )
                adf_result = [
                    lags,
                    n_obs,
                    statistic,
                    p_value,
                    *np.round(critical_values, 3),
                    bool(p_value <= 0.05),
                ]
            rows.append((key, name, order, n, *adf_result))
        expected += [
            (*row, next((candidate[2] for candidate in rows if candidate[-1]), None))
            for row in rows
        ]
    assert_rows(jobs.series_integration_report(spark, meter_data), expected)


@pytest.mark.parametrize("order", [1, 2])
def test_vector_autoregression_forecasts_recursively(
    spark, meter_data, any_size, tmp_path, order
):
    expected = []
    for key in range(1, 5):
        n_train = len(METERS[key]) * 7 // 10
        levels, actual = np.split(METERS[key], [n_train])
        diffs = np.diff(levels, order, axis=0)
        lagged_diffs = (diffs[5 - lag : -lag] for lag in range(1, 6))
        coefficients, _ = by_hand.regress(
            diffs[5:], np.ones(len(diffs) - 5), *lagged_diffs
        )
        for _ in actual:
            next_diff = (
                np.append(1, np.diff(levels[-7:], order, axis=0)[:-6:-1]) @ coefficients
            )
            levels = np.vstack(
                [
                    levels,
                    next_diff + levels[-1] + (order - 1) * (levels[-1] - levels[-2]),
                ]
            )
        forecast = levels[n_train:]
        smape = (
            (200 * abs(actual - forecast) / (abs(actual) + abs(forecast)))
            .mean(axis=0)
            .round(2)
        )
        for (step, i), value in np.ndenumerate(actual):
            timestamp = START + timedelta(hours=n_train + step)
            expected.append(
                (
                    key,
                    jobs.SERIES_VARIABLES[i],
                    timestamp,
                    step + 1,
                    value,
                    forecast[step, i],
                    smape[i],
                )
            )
    assert_rows(
        jobs.series_multivariate_forecast(
            spark, meter_data, str(tmp_path), order=order
        ),
        expected,
    )
    kind_counts_df = (
        read_table(spark, str(tmp_path / "forecasts"))
        .where("series_id = 1")
        .groupBy("kind")
        .count()
    )
    assert_rows(
        kind_counts_df, [("train", 3 * 910), ("test", 3 * 390), ("forecast", 3 * 390)]
    )


def test_pooled_lag_model_is_validated_under_every_scheme(spark, meter_data):
    def get_split_indices(scheme: str, fold: int, n_windows: int) -> tuple:
        n = n_windows * 7 // 10
        if scheme == "holdout":
            return range(n), range(n, n_windows)
        if scheme == "sliding":
            origin = n - (5 - fold) * (n // 6)
            return range(max(origin - 2 - n // 5, 0), origin - 2), range(
                origin, origin + n // 6
            )
        block = np.array_split(np.arange(n), 5)[fold]
        gap = 3 * (scheme == "gapped")
        return [
            i for i in range(n) if not block[0] - gap <= i <= block[-1] + gap
        ], block

    series_windows = [
        np.lib.stride_tricks.sliding_window_view(METERS[key][:, 0], 8)
        for key in range(1, 7)
    ]
    expected = []
    for split in [*product(jobs.FOLD_SCHEMES, range(5)), ("holdout", 0)]:
        train, test = (
            np.vstack(
                [
                    windows[get_split_indices(*split, len(windows))[role]]
                    for windows in series_windows
                ]
            )
            for role in (0, 1)
        )
        coefficients, _ = by_hand.regress(
            train[:, 6:], np.ones(len(train)), train[:, :6]
        )
        for horizon, errors in enumerate(
            (test[:, 6:] - coefficients[0] - test[:, :6] @ coefficients[1:]).T, 1
        ):
            expected.append(
                (
                    *split,
                    horizon,
                    len(train),
                    len(test),
                    abs(errors).mean(),
                    np.sqrt((errors**2).mean()),
                )
            )
    assert_rows(jobs.series_lag_model_validation(spark, meter_data), expected)
    estimator_errors_df = jobs.series_lag_model_validation(
        spark, meter_data, validation.from_estimator(Ridge()), {}
    )
    assert_rows(estimator_errors_df, expected[-2:])
