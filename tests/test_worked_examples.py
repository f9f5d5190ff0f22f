"""Edge-case tests using small synthetic datasets and hand-calculated expected results."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from larkspur.catalog.products import EXPORT_SCHEMA
from larkspur.catalog.ranking import rank_by_level, score_products
from larkspur.credit.rollup import MeanRollup
from larkspur.credit.tables import MISSING_DATE_SENTINEL, SCHEMAS
from larkspur.plans.bounded import inline_table
from larkspur.reports.calendar import weekday_totals
from larkspur.series import folds, windows
from larkspur.series.panel import Panel
from larkspur.series.recurrence import ADDITIVE, MULTIPLICATIVE, ModelComponents
from larkspur.series.relations import TRACE_CRITICAL_VALUES
from larkspur.series.smoothing import SmoothingModel, smooth
from tests.support import assert_rows


def table(spark, schema: str, **columns: list):
    """Build a DataFrame from column values. Applicant and loan IDs default to 1; other columns default to null."""
    default_ids = {"sk_id_curr": 1, "sk_id_prev": 1}
    rows = [
        default_ids | dict(zip(columns, row))
        for row in zip(*columns.values(), strict=True)
    ]
    return inline_table(spark, rows, SCHEMAS.get(schema, schema))


def figures(history) -> dict:
    return {(row.scope, row.stat): row for row in history.long_form().collect()}


def assert_values(row, **expected) -> None:
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def series(spark, values) -> Panel:
    rows = [
        (1, datetime(2024, 1, 1) + timedelta(hours=t), float(x))
        for t, x in enumerate(values)
    ]
    return Panel.from_readings(
        inline_table(spark, rows, "series_id int, ts timestamp_ntz, x double"), "x"
    )


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("ts").collect()]


def test_mean_rollup_averages_bureau_months_per_loan_first(spark):
    tables = {name: table(spark, name) for name in SCHEMAS} | {
        "applications": table(spark, "applications", sk_id_curr=[1, 2]),
        "bureau": table(
            spark,
            "bureau",
            sk_id_bureau=[1, 2],
            days_credit=[MISSING_DATE_SENTINEL, -1],
            credit_type=["Car", None],
        ),
        "bureau_balance": table(
            spark, "bureau_balance", sk_id_bureau=[1, 1, 1, 2], status=list("CCCX")
        ),
    }
    bureau_features = {"count": 2.0, "days_credit": 182_621.0, "credit_type=Car": 0.5}
    balance_features = {"count": 2.0, "status=C": 0.5, "status=X": 0.5}
    expected = [(1, "bureau", *feature) for feature in bureau_features.items()]
    expected += [
        (1, "bureau_balance", *feature) for feature in balance_features.items()
    ]
    assert_rows(MeanRollup.build(tables).long_form(), expected)


def test_market_ranking(spark):
    products_df = table(
        spark,
        EXPORT_SCHEMA,
        row_id=range(8),
        code=list("abcdefag"),
        brands=["big"] * 7 + ["small"],
        serving_size=["10", "40", "one cup", "20", "20", "20", None, "1"],
        sugars_100g=[10.0, 20.0, 50.0, None, 0.0, 40.0, 1.0, 1.0],
        proteins_100g=[8.0, 4.0, 2.0, 0.0, 9.0, None, 1.0, 1.0],
    )
    # Medians: sugar fraction 0.2, serving size 20, protein 3 g. The maximum reach is 200.
    score_sums = {
        "a": 0.5 + 1 + 0.9,
        "b": 1 + 0.5 + 0.8,
        "d": 0.5 + 0.8,
        "f": 0.25 + 0.375 + 0.6,
        "c": 0.2 + 0.25 + 0.5,
    }
    expected = [
        ("product", rank, code, 1, total / 3)
        for rank, (code, total) in enumerate(score_sums.items(), 1)
    ]
    assert_rows(
        rank_by_level(score_products(products_df)),
        [*expected, ("brand", 1, "big", 5, sum(score_sums.values()) / 3)],
    )


def test_weekday_totals_by_decade_skip_invalid_dates(spark):
    rows = [
        (2000, 2, 29, 1),
        (2000, 2, 29, 2),
        (2001, 1, 1, 4),
        (1900, 2, 29, 8),
        (2001, 4, 31, 9),
        (2001, 1, 2, None),
    ]
    result_df = weekday_totals(
        inline_table(spark, rows, "year int, month int, day int, tally int"), "tally"
    )
    assert_rows(result_df, [(2000, 2, None, 3, *[None] * 5), (2010, 1, 4, *[None] * 6)])


def test_running_statistics_and_moving_average_bands(spark):
    panel = series(spark, [1, 3, 8, 4])
    running_stats_df = windows.with_differences(
        windows.with_expanding_stats(panel), {"change": 2}
    ).rows()
    assert column(running_stats_df, "running_std") == pytest.approx(
        [None, 2**0.5, 13**0.5, (26 / 3) ** 0.5]
    )
    assert column(running_stats_df, "change") == [None, None, 7, 1]
    # The residuals after the first full window are 2.5 and -2.
    half_width = 2.25 + 1.96 * 2.25
    upper_band = column(
        windows.with_moving_average_bands(panel, 2).rows(), "upper_band"
    )
    assert upper_band == pytest.approx(
        [None, 2 + half_width, 5.5 + half_width, 6 + half_width]
    )


def test_trend_smoothing_on_linear_series_with_final_jump(spark):
    models = {
        "linear": SmoothingModel(ModelComponents(ADDITIVE), 0.3, 0.1),
        "damped": SmoothingModel(ModelComponents(ADDITIVE), 0.3, 0.1, phi=0.9),
        "growth": SmoothingModel(ModelComponents(MULTIPLICATIVE), 0.3, 0.1),
    }
    fits_pdf = (
        smooth(series(spark, [*range(12, 32, 2), 42]), models, steps=2)
        .toPandas()
        .sort_values("ts")
    )
    estimates = fits_pdf.groupby("model").estimate.agg(list)
    assert estimates["linear"] == pytest.approx([*range(12, 34, 2), 35 + 2.3, 35 + 4.6])
    assert estimates["damped"][:2] == pytest.approx([11.8, 11.86 + 0.9 * 1.806])
    assert estimates["growth"][:2] == pytest.approx([12, 14.4])


def test_blocked_and_sliding_fold_boundaries(spark):
    def render_folds(folds_df) -> list[str]:
        symbols = {
            (row.fold, row.place): {"train": "x", "gap": "-", "test": "T"}[row.role]
            for row in folds_df.collect()
        }
        return [
            "".join(symbols.get((fold, position), ".") for position in range(13))
            for fold in range(5)
        ]

    panel = series(spark, range(13))
    expected_blocked = [
        "TTT---xxxxxxx",
        "---TTT---xxxx",
        "xxx---TTT---x",
        "xxxxxx---TT--",
        "xxxxxxxx---TT",
    ]
    expected_sliding = [
        "x..TT........",
        ".xx..TT......",
        "...xx..TT....",
        ".....xx..TT..",
        ".......xx..TT",
    ]
    assert render_folds(folds.blocked_folds(panel, 5, gap=3)) == expected_blocked
    assert render_folds(folds.sliding_folds(panel, 5, gap=2)) == expected_sliding
    assert folds.sliding_folds(series(spark, range(12)), 5, gap=2).isEmpty()


@pytest.mark.parametrize("width", range(1, 7))
def test_trace_critical_values_match_simulated_random_walks(width):
    steps = np.random.default_rng(width).normal(size=(6000, 400, width))
    orthonormal_walks = np.linalg.qr(steps.cumsum(axis=1) - steps).Q
    trace_stats = ((orthonormal_walks.swapaxes(1, 2) @ steps) ** 2).sum(axis=(1, 2))
    for alpha, critical_values in TRACE_CRITICAL_VALUES.items():
        assert np.quantile(trace_stats, 1 - alpha) == pytest.approx(
            critical_values[width - 1], rel=0.04, abs=0.4
        )
