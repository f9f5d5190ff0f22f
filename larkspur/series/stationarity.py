"""Stationarity (unit root) and heteroskedasticity tests for time series."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from numpy.polynomial.polynomial import polyval
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from larkspur.functions.quoting import literal
from larkspur.functions.tails import chi_square_tail, f_tail, normal_cdf, probability
from larkspur.operators.aggregation import aggregate
from larkspur.operators.rowwise import derive
from larkspur.plans.lookup import join_lookup
from larkspur.series.least_squares import (
    COLLINEAR,
    cross_products,
    lag_matrix,
    get_owned_points,
    triangular_factor,
)
from larkspur.series.panel import SERIES, TIME, Panel, SeriesChunk
from larkspur.series.windows import with_differences

MIN_TEST_POINTS = 30

# MacKinnon (1994), regression with a constant: the p-value is the normal CDF of a polynomial in the statistic.
# Coefficients, lowest power first, for statistics up to and above the breakpoint, followed by the valid range.
_P_VALUE_BREAKPOINT = -1.61
_SMALL_P_COEFFICIENTS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFICIENTS = (1.7339, 0.93202, -0.12745, -0.010368)
_STATISTIC_RANGE = (-18.83, 2.74)

# MacKinnon (2010): critical values by significance level in percent, as polynomials in 1 / n_obs, lowest power first.
_CRITICAL_VALUES = {
    1: (-3.43035, -6.5393, -16.786, -79.433),
    5: (-2.86154, -2.8903, -4.234, -40.040),
    10: (-2.56677, -1.5384, -2.809),
}

CRITICAL_VALUE_5_PERCENT = -2.8616

# A sum of squares this small, relative to that of the underlying values, is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-22


def adf_test(panel: Panel, significance: float = 0.05) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test with a constant, selecting the lag order by AIC.

    Returns, per series: `n`, `n_lags`, `statistic`, `p_value` to four decimals, `stationary`, `critical_1`,
    `critical_5` and `critical_10`. Results are null for a series with fewer than `MIN_TEST_POINTS` points or a
    degenerate regression.
    """
    return _with_stationarity_results(
        unit_root_statistics(panel.centred(), constant=True), significance
    )


def integration_orders(
    panel: Panel, max_order: int = 2, significance: float = 0.05
) -> DataFrame:
    """Run the ADF test on each series at every `diff_order` that leaves at least `MIN_TEST_POINTS` points.

    In addition to the `adf_test` columns, `n_obs` is the number of observations in the regression and `needed_order`
    is the lowest order at which the series is stationary, if any.
    """

    def compute_sums_per_order(stretch: SeriesChunk) -> np.ndarray:
        chunks = accumulate(
            range(max_order),
            lambda previous, _: _difference_chunk(previous, 1),
            initial=stretch,
        )
        return np.concatenate(list(map(_unit_root_sums, chunks)))

    def fit_orders(sums: np.ndarray, n: int) -> list[tuple[float, ...]]:
        parts = np.split(
            sums, np.cumsum([_sums_size(n - order) for order in range(max_order)])
        )
        return [
            (order, *_fit_unit_root(part, n - order, True))
            for order, part in enumerate(parts)
            if len(part)
        ]

    eligible = panel.where(f"n >= {MIN_TEST_POINTS}").centred()
    results = eligible.reduce(
        compute_sums_per_order,
        fit_orders,
        ["diff_order", "n_lags", "statistic"],
        f"{_OVERLAP_SQL} + {max_order}",
    )
    count_exprs = {
        "diff_order": "int(diff_order)",
        "n_lags": "int(n_lags)",
        "n": "n - int(diff_order)",
    }
    tests = _with_stationarity_results(derive(results, count_exprs), significance)
    needed_order = F.min(when(col("stationary"), col("diff_order"))).over(
        Window.partitionBy(SERIES)
    )
    return tests.withColumns(
        {"n_obs": expr("n - n_lags - 1"), "needed_order": needed_order}
    )


def _with_stationarity_results(tests: DataFrame, significance: float) -> DataFrame:
    critical_values = (
        " + ".join(
            f"{literal(coef)} / pow(n - 1 - n_lags, {power})"
            for power, coef in enumerate(coefs)
        )
        + f" AS critical_{level}"
        for level, coefs in _CRITICAL_VALUES.items()
    )
    tests = tests.withColumn(
        "p_value", F.round(probability(adf_p_value, "statistic"), 4)
    )
    return tests.selectExpr(
        "*", f"p_value <= {literal(significance)} AS stationary", *critical_values
    )


def adf_p_value(statistic: np.ndarray | float) -> np.ndarray:
    """Approximate the p-value of a Dickey-Fuller statistic from a regression with a constant."""
    min_statistic, max_statistic = _STATISTIC_RANGE
    conditions = [
        statistic < min_statistic,
        statistic > max_statistic,
        statistic <= _P_VALUE_BREAKPOINT,
    ]
    z_small_p = polyval(statistic, _SMALL_P_COEFFICIENTS)
    z_large_p = polyval(statistic, _LARGE_P_COEFFICIENTS)
    return normal_cdf(np.select(conditions, [-np.inf, np.inf, z_small_p], z_large_p))


def unit_root_statistics(
    panel: Panel, constant: bool, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute the AIC-selected `n_lags` and the t-statistic of the lagged level (`statistic`) for each series."""
    results = panel.reduce(
        _unit_root_sums,
        lambda sums, n: [_fit_unit_root(sums, n, constant)],
        ["n_lags", "statistic"],
        context=_OVERLAP_SQL,
        carry=carry,
    )
    return results.withColumn("n_lags", col("n_lags").cast("int"))


def find_stationary_lags(
    panel: Panel, max_lag: int = 10, critical_value: float = CRITICAL_VALUE_5_PERCENT
) -> DataFrame:
    """Find each series' smallest `diff_lag` at which x[t] - x[t - lag] is stationary, and its ADF `statistic`.

    Lag 0 is the undifferenced series. Both columns are null if no lag gives a stationary series.
    """

    def compute_sums_per_lag(stretch: SeriesChunk) -> np.ndarray:
        return np.concatenate(
            [
                _unit_root_sums(_difference_chunk(stretch, lag))
                for lag in range(max_lag + 1)
            ]
        )

    def find_first_stationary_lag(
        sums: np.ndarray, n: int
    ) -> list[tuple[float, float]]:
        for lag in range(max_lag + 1):
            lag_sums, sums = np.split(sums, [_sums_size(n - lag)])
            _, statistic = _fit_unit_root(lag_sums, n - lag, True)
            if statistic < critical_value:
                return [(lag, statistic)]
        return [(np.nan, np.nan)]

    lags = panel.centred().reduce(
        compute_sums_per_lag,
        find_first_stationary_lag,
        ["diff_lag", "statistic"],
        f"{_OVERLAP_SQL} + {max_lag}",
    )
    return lags.withColumn("diff_lag", col("diff_lag").cast("int"))


def difference_at_lags(panel: Panel, lags: DataFrame, max_lag: int = 10) -> DataFrame:
    """Difference each series at its `diff_lag` from `find_stationary_lags`, returning `value` with its timestamps."""
    diff_columns = {f"_difference_{lag}": lag for lag in range(1, max_lag + 1)}
    selected_lags = lags.where("diff_lag IS NOT NULL").select(SERIES, "diff_lag")
    points = join_lookup(
        with_differences(panel, diff_columns).rows(), selected_lags, [SERIES], "inner"
    ).where("t > diff_lag")
    return points.selectExpr(
        SERIES,
        TIME,
        "diff_lag",
        f"array({panel.value}, {', '.join(diff_columns)})[diff_lag] AS value",
    )


def heteroskedasticity_tests(panel: Panel, min_points: int = 10) -> DataFrame:
    """Test the residuals of a linear trend, returning a `statistic` and `p_value` per series and `test_name`.

    'breusch_pagan' regresses the squared residuals on time and 'white' on time and its square. The two-sided
    'goldfeld_quandt' compares the residual variances of separate fits to the two halves. A perfect fit gives nulls.
    """
    value = panel.value
    trend_aggs = {"_slope": f"regr_slope({value}, t)", "_mean": f"avg({value})"}
    points = (
        panel.where(f"n >= {min_points}")
        .with_totals(trend_aggs)
        .derive({"u": "t - (n + 1) / 2"})
    )
    points = points.derive({"e": f"{value} - _mean - _slope * u"}).rows()
    tolerance = f"{literal(_ROUNDING_TOLERANCE)} * sum({value} * {value})"

    def residual_variance_sql(condition: str) -> str:
        e = f"IF({condition}, e, NULL)"
        u = f"IF({condition}, u, NULL)"
        tss = f"count({e}) * var_pop({e})"
        rss = f"({tss} - count({e}) * try_divide(pow(covar_pop({e}, {u}), 2), var_pop({u})))"
        return f"IF({rss} > {literal(COLLINEAR)} * {tss} + {tolerance}, try_divide({rss}, count({e}) - 2), NULL)"

    def lm_statistic_sql(regressor: str) -> str:
        is_defined = f"sum(e * e) > {tolerance} AND var_pop(e * e) > {literal(_ROUNDING_TOLERANCE)} * pow(avg(e * e), 2)"
        r_squared = f"try_divide(pow(covar_pop(e * e, {regressor}), 2), var_pop(e * e) * var_pop({regressor}))"
        return f"IF({is_defined}, n * {r_squared}, NULL)"

    # Centred time is uncorrelated with its square, so their R-squared values are additive.
    statistics = {
        "breusch_pagan": lm_statistic_sql("u"),
        "white": f"{lm_statistic_sql('u')} + {lm_statistic_sql('u * u')}",
        "goldfeld_quandt": f"{residual_variance_sql('t > n div 2')} / {residual_variance_sql('t <= n div 2')}",
    }
    upper_tail = probability(
        f_tail, "goldfeld_quandt", expr("n - n div 2 - 2"), expr("n div 2 - 2")
    )
    p_values = {
        "breusch_pagan": probability(chi_square_tail, "breusch_pagan", lit(1)),
        "white": probability(chi_square_tail, "white", lit(2)),
        "goldfeld_quandt": 1 - F.abs(1 - 2 * upper_tail),
    }
    test_structs = (
        struct(
            lit(name).alias("test_name"),
            "n",
            col(name).alias("statistic"),
            F.round(p, 6).alias("p_value"),
        )
        for name, p in p_values.items()
    )
    return aggregate(points, [SERIES, "n"], statistics).select(
        SERIES, inline(array(*test_structs))
    )


def _max_lags(n: int) -> int:
    """Return the maximum lag order according to Schwert's rule."""
    return math.ceil(12 * (n / 100) ** 0.25)


# SQL for the chunk overlap: enough preceding points to cover `_max_lags`.
_OVERLAP_SQL = "(ceil(12 * pow(n / 100, 0.25D)) + 2)"


def _sums_size(n: int) -> int:
    return 0 if n < MIN_TEST_POINTS else 2 + 4 * (_max_lags(n) + 1)


def _difference_chunk(stretch: SeriesChunk, lag: int) -> SeriesChunk:
    if lag == 0:
        return stretch
    diffs = stretch.values[lag:] - stretch.values[:-lag]
    return SeriesChunk(
        diffs, stretch.n - lag, stretch.start, max(stretch.owned - lag, 0)
    )


def _unit_root_sums(stretch: SeriesChunk) -> np.ndarray:
    """Compute a chunk's sufficient statistics for the regression at the maximum lag, in space linear in that lag.

    These are the sum and sum of squares of the lagged level, the cross products of the level and of the difference
    with each lagged difference, and the series' first and last points.
    """
    if stretch.n < MIN_TEST_POINTS:
        return np.zeros(0)
    max_lags = _max_lags(stretch.n)
    offset = max(stretch.owned, max_lags + 1) - stretch.start
    levels = stretch.values[offset - 1 : -1, 0]
    diffs = np.diff(stretch.values[offset - 1 - max_lags :, 0])
    products = np.zeros((2, max_lags + 1))
    if len(levels):
        products = [
            np.correlate(diffs, other)[::-1] for other in (levels, diffs[max_lags:])
        ]
    boundary_points = (
        get_owned_points(stretch, start, max_lags + 1)[:, 0]
        for start in (0, stretch.n - max_lags - 1)
    )
    return np.concatenate(
        [[levels.sum(), levels @ levels], *products, *boundary_points]
    )


def _build_gram_matrix(sums: np.ndarray, n: int) -> np.ndarray:
    """Build X'X for the constant, lagged level, difference and lagged differences from `_unit_root_sums`."""
    level_products, diff_products, head, tail = sums[2:].reshape(4, -1)
    gram = np.empty((len(head) + 2, len(head) + 2))
    gram[0] = gram[:, 0] = [n - len(head), sums[0], *(tail - head)[::-1]]
    gram[1] = gram[:, 1] = [*sums[:2], *level_products]
    diff_block = gram[2:, 2:]
    diff_block[0] = diff_block[:, 0] = diff_products
    # Lagging both factors by one more step adds a term at the start of the series and drops one at the end.
    added = np.diff(head)[::-1]
    dropped = np.diff(tail)[::-1]
    for lag, correction in enumerate(
        np.outer(added, added) - np.outer(dropped, dropped)
    ):
        diff_block[lag + 1, 1:] = diff_block[lag, :-1] + correction
    return gram


def _fit_unit_root(sums: np.ndarray, n: int, constant: bool) -> tuple[float, float]:
    """Return the lag order with the lowest AIC and the level's t-statistic after refitting on all usable points."""
    if n < MIN_TEST_POINTS:
        return np.nan, np.nan
    max_lags = _max_lags(n)
    gram = _build_gram_matrix(sums, n)
    intercept_cols = [0] * constant
    level_col = 1
    diff_col = 2

    def get_last_factor_row(matrix: np.ndarray, *columns: int) -> np.ndarray:
        return triangular_factor(matrix[np.ix_(columns, columns)])[-1]

    sequential_ss = (
        get_last_factor_row(
            gram, *intercept_cols, level_col, *range(3, 3 + max_lags), diff_col
        )
        ** 2
    )
    if np.isnan(sequential_ss).any():
        return np.nan, np.nan
    rss = np.cumsum(sequential_ss[::-1])[max_lags::-1]
    n_lags = int(
        np.argmin((n - 1 - max_lags) * np.log(rss) + 2 * np.arange(max_lags + 1))
    )

    head = sums[2:].reshape(4, -1)[2]
    head_gram = cross_products(
        np.ones(max_lags - n_lags),
        head[n_lags:-1],
        np.diff(head)[n_lags:],
        lag_matrix(np.diff(head), n_lags, n_lags),
    )
    *_, effect, residual_norm = get_last_factor_row(
        gram[: 3 + n_lags, : 3 + n_lags] + head_gram,
        *intercept_cols,
        *range(3, 3 + n_lags),
        level_col,
        diff_col,
    )
    return n_lags, effect / residual_norm * math.sqrt(
        n - 1 - n_lags - (constant + 1 + n_lags)
    )
