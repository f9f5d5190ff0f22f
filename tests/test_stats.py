import math

import numpy as np
import pandas as pd
import pytest

from larkspur.functions.tails import chi_square_tail
from larkspur.plans.bounded import inline_table
from larkspur.reports import statistics_jobs
from larkspur.sources.tables import load_table
from larkspur.stats import correlation
from larkspur.stats.categorical import chi_square, eta_squared
from larkspur.stats.concentration import gini, lorenz_curve
from larkspur.stats.distributions import histogram, kernel_density
from larkspur.stats.ranks import pair_association
from larkspur.stats.univariate import univariate_summary
from tests.support import assert_rows


def test_lorenz_curve_and_gini_use_only_positive_values(spark):
    df = inline_table(spark, zip([3, 1, 0, 4, -2, 2, None]), "x int")
    assert_rows(
        lorenz_curve(df, "x").select("place", "amount_share"),
        enumerate([0.0, 0.1, 0.3, 0.6, 1.0]),
    )
    assert_rows(gini(df, [], "x"), [(4, 10.0, 0.25)])
    assert lorenz_curve(df.where("x < 1"), "x").count() == 0


def test_skewness_and_kurtosis_are_bias_corrected_and_handle_small_and_constant_groups(
    spark,
):
    groups = {
        "skewed": [1, 2, 3, 4, 10, math.inf],
        "constant": [0.1] * 5,
        "three": [1, 2, 3],
        "one": [7],
    }
    df = inline_table(
        spark,
        [(key, float(x)) for key, xs in groups.items() for x in xs],
        "key string, x double",
    )
    expected = [
        ("skewed", 1.697056275, 3.152),
        ("constant", 0.0, 0.0),
        ("three", 0.0, None),
        ("one", None, None),
    ]
    assert_rows(
        univariate_summary(df, ["key"], "x").select("key", "skewness", "kurtosis"),
        expected,
    )


def test_constant_column_falls_in_first_bin_and_has_no_density(spark):
    df = inline_table(spark, [("k", 2.0)] * 3, "key string, x double")
    assert_rows(histogram(df, ["key"], "x"), [("k", 0, 2.0, 2.0, 3)])
    assert kernel_density(df, ["key"], ["x"]).count() == 0


def test_histogram_and_kernel_density_without_group_keys(spark):
    df = inline_table(spark, zip([0.0, 1.0, 4.0]), "x double")
    assert_rows(histogram(df, [], "x", bins=2), [(0, 0.0, 2.0, 2), (1, 2.0, 4.0, 1)])
    density_pdf = kernel_density(df, [], ["x"]).toPandas().sort_values("x")
    assert np.trapezoid(density_pdf.density, density_pdf.x) == pytest.approx(
        1, abs=0.01
    )


def test_joint_density_matches_full_covariance_gaussian_kde(spark, tiny_data):
    scores_df = (
        load_table(spark, tiny_data, "applications")
        .where("target = 0")
        .select("ext_source_2", "ext_source_3")
    )
    points = scores_df.dropna().toPandas().to_numpy()
    grid_pdf = (
        statistics_jobs.score_joint_density(spark, tiny_data)
        .where("target = 0")
        .toPandas()
    )
    kernel_cov = np.cov(points.T) * len(points) ** (-1 / 3)
    offsets = grid_pdf[["x", "y"]].to_numpy()[:, None] - points
    kernel_values = np.exp(
        -np.einsum("gpi,ij,gpj->gp", offsets, np.linalg.inv(kernel_cov), offsets) / 2
    )
    assert len(grid_pdf) == 25 * 25
    assert np.allclose(
        grid_pdf.density,
        kernel_values.mean(axis=1) / (2 * np.pi * np.sqrt(np.linalg.det(kernel_cov))),
    )


def test_eta_squared_of_two_classes(spark):
    df = inline_table(
        spark, zip("aaabbb", range(1, 7), [1] * 6), "class string, x int, constant int"
    )
    effect_sizes_df = eta_squared(df, ["class"], ["x", "constant"]).select(
        "column_name", "eta_squared", "strength"
    )
    assert_rows(
        effect_sizes_df.distinct(),
        [("x", 13.5 / 17.5, "strong"), ("constant", None, None)],
    )


def test_chi_square_applies_yates_correction_only_to_2x2_test_statistic(spark):
    rows = (
        [("a", "one", 0)] * 10
        + [("a", "one", 1)] * 20
        + [("b", "one", 0)] * 20
        + [("b", "one", 1)] * 10
    )
    chi_square_df = chi_square(
        inline_table(spark, rows, "pair string, single string, y int"),
        ["pair", "single"],
        "y",
    )
    result_df = chi_square_df.select(
        "column_name", "cell_share", "dof", "statistic", "p_value", "dependent"
    ).distinct()
    assert_rows(
        result_df,
        [("pair", 0.25, 1, 5.4, 0.020137, True), ("single", None, 0, 0.0, 1.0, False)],
    )


def test_crosstab_job_includes_empty_cells(spark, small_data):
    applications_pdf = load_table(spark, small_data, "applications").toPandas()
    for col_name, cells_pdf in (
        statistics_jobs.chi_square_crosstab(spark, small_data)
        .toPandas()
        .groupby("column_name")
    ):
        observed = pd.crosstab(
            applications_pdf[col_name], applications_pdf.target
        ).to_numpy()
        expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / observed.sum()
        dof = len(observed) - 1
        statistic = (
            np.maximum(abs(observed - expected) - 0.5 * (dof == 1), 0) ** 2 / expected
        ).sum()
        cells_pdf = cells_pdf.sort_values(["category", "target"])
        assert cells_pdf.observed.tolist() == observed.ravel().tolist()
        assert np.allclose(cells_pdf.expected, expected.ravel())
        assert np.allclose(
            cells_pdf[["dof", "statistic", "p_value"]],
            [dof, statistic, chi_square_tail(statistic, dof)],
            atol=1e-6,
        )


def test_pairwise_regression_matches_numpy(spark, small_data):
    applications_pdf = load_table(spark, small_data, "applications").toPandas()
    fits = statistics_jobs.pairwise_regression(spark, small_data).collect()
    assert len(fits) == 15 * (1 + applications_pdf.name_contract_type.nunique())
    for fit in fits:
        segment_mask = (applications_pdf.name_contract_type == fit.segment) | (
            fit.segment == correlation.ALL_ROWS
        )
        x, y = (
            applications_pdf[segment_mask][[fit.x_name, fit.y_name]]
            .dropna()
            .to_numpy()
            .T
        )
        r = np.corrcoef(x, y)[0, 1]
        slope, intercept = np.polyfit(x, y, 1)
        assert (fit.n, fit.slope, fit.r) == pytest.approx((len(x), slope, r))
        assert fit.intercept == pytest.approx(intercept, abs=1e-12 * y.mean())
        # Under independence, r has a density proportional to (1 - r^2)^((n - 4) / 2).
        grid = np.linspace(0, 1, 200_001)
        density = (1 - grid**2) ** ((len(x) - 4) / 2)
        assert fit.p_value == pytest.approx(
            density[grid >= abs(r)].sum() / density.sum(), abs=0.001
        )


def test_correlations_handle_large_offsets_and_pairwise_constant_columns(spark):
    rows = [
        (1e9 + 1, 2.0, 0.1),
        (1e9 + 2, 4.0, 0.1),
        (1e9 + 4, 8.0, 0.1),
        (1e9 + 3, None, 7.0),
    ]
    corr_df = correlation.correlation_matrix(
        inline_table(spark, rows, "a double, b double, c double"), ["a", "b", "c"]
    )
    assert_rows(
        corr_df.where("first_name = 'b'"), [("b", "a", 3, 1.0), ("b", "c", 3, None)]
    )
    assert_rows(
        correlation.strong_correlations(corr_df, 0.9).select("first_name", "p_value"),
        [("a", 0.0), ("b", 0.0)],
        1e-6,
    )


def test_pruning_drops_column_correlated_with_two_others(spark):
    a, c = np.random.default_rng(0).normal(size=(2, 200))
    df = inline_table(
        spark, np.column_stack([a, a + c, c]).tolist(), "a double, b double, c double"
    )
    assert correlation.prune_correlated(df, df.columns, min_r_squared=0.3).columns == [
        "a",
        "c",
    ]


def test_rank_correlations_match_brute_force_reference(spark, any_size):
    rng = np.random.default_rng(0)
    x = rng.normal(size=400)
    groups = {
        "long": (x.round(2), (x + rng.normal(size=400)).round(1)),
        "half tied": (np.maximum(x[:150], 0), rng.normal(size=150)),
        "few values": (rng.integers(3, size=200), rng.integers(2, size=200)),
        "reversed": (x[:9], -x[:9]),
    }
    expected = [("constant", None, None), ("single", None, None)]
    for key, (xs, ys) in groups.items():
        x_signs = np.sign(xs[:, None] - xs)
        y_signs = np.sign(ys[:, None] - ys)
        spearman = pd.Series(xs).rank().corr(pd.Series(ys).rank())
        expected.append(
            (
                key,
                spearman,
                (x_signs * y_signs).sum()
                / np.sqrt((x_signs * x_signs).sum() * (y_signs * y_signs).sum()),
            )
        )
    groups |= {"constant": (x[:50], np.ones(50)), "single": ([1], [2])}
    rows = [
        (key, float(a), float(b))
        for key, samples in groups.items()
        for a, b in zip(*samples)
    ]
    result_df = pair_association(
        inline_table(spark, rows, "key string, x double, y double"), ["key"], ["x", "y"]
    )
    assert_rows(result_df.select("key", "spearman", "kendall"), expected)
