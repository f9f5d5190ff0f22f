"""Single-series reference implementations used to validate the distributed time-series statistics."""

import math

import numpy as np

from larkspur.functions.tails import chi_square_tail, f_tail


def regress(y, *regressors):
    """Fit an ordinary least squares regression and return the coefficients and residuals."""
    design = np.column_stack(regressors)
    coefficients = np.linalg.lstsq(design, y)[0]
    return coefficients, y - design @ coefficients


def dickey_fuller(x, constant=True):
    max_lags = math.ceil(12 * (len(x) / 100) ** 0.25)
    diffs = np.diff(x)

    def fit(lags, start):
        lagged_diffs = [diffs[start - lag : -lag] for lag in range(1, lags + 1)]
        design = np.column_stack(
            [x[start:-1], *lagged_diffs, *[np.ones(len(diffs) - start)] * constant]
        )
        coefficients, residuals = regress(diffs[start:], design)
        n_obs, n_params = design.shape
        variance = (
            residuals
            @ residuals
            / (n_obs - n_params)
            * (np.linalg.pinv(design)[0] ** 2).sum()
        )
        return n_obs * np.log(
            residuals @ residuals / n_obs
        ) + 2 * n_params, coefficients[0] / np.sqrt(variance)

    lags = min(range(max_lags + 1), key=lambda lags: fit(lags, max_lags)[0])
    return lags, fit(lags, lags)[1]


def correlogram(x):
    n, centred = len(x), x - x.mean()
    acf = np.array(
        [centred[k:] @ centred[: n - k] for k in range(min(24, n // 2) + 1)]
    ) / (centred @ centred)
    for k in range(1, len(acf)):
        pacf = np.linalg.solve(
            acf[abs(np.arange(k)[:, None] - np.arange(k))], acf[1 : k + 1]
        )[-1]
        yield k, n, acf[k], 1.959964 * np.sqrt(
            (1 + 2 * (acf[1:k] ** 2).sum()) / n
        ), pacf, 1.959964 / np.sqrt(n)


def heteroskedasticity_tests(x):
    n, t = len(x), np.arange(1.0, len(x) + 1)
    squared_residuals = regress(x, t**0, t)[1] ** 2
    for name, degree in (("breusch_pagan", 1), ("white", 2)):
        statistic = n * (
            1
            - regress(squared_residuals, np.vander(t / n, degree + 1))[1].var()
            / squared_residuals.var()
        )
        yield name, n, statistic, round(chi_square_tail(statistic, degree), 6)
    split_residuals = [
        regress(x[part], t[part] ** 0, t[part])[1]
        for part in (slice(n // 2), slice(n // 2, n))
    ]
    first_var, second_var = (
        residuals @ residuals / (len(residuals) - 2) for residuals in split_residuals
    )
    upper_tail = f_tail(
        second_var / first_var, len(split_residuals[1]) - 2, len(split_residuals[0]) - 2
    )
    yield "goldfeld_quandt", n, second_var / first_var, round(
        2 * min(upper_tail, 1 - upper_tail), 6
    )


def granger(response, predictor):
    statistics = []
    for lags in range(1, 13):
        y_lags, x_lags = (
            [x[lags - lag : -lag] for lag in range(1, lags + 1)]
            for x in (response, predictor)
        )
        ssr_restricted, ssr_full = (
            (
                regress(response[lags:], np.ones(len(y_lags[0])), *regressors)[1] ** 2
            ).sum()
            for regressors in (y_lags, y_lags + x_lags)
        )
        statistics.append(
            (len(response) - lags) * (ssr_restricted - ssr_full) / ssr_full
        )
    return round(
        min(chi_square_tail(s, lags) for lags, s in enumerate(statistics, 1)), 4
    ), max(statistics)


def johansen(levels):
    diffs = np.diff(levels, axis=0)
    lagged_diffs = [diffs[5 - lag : -lag] for lag in range(1, 6)]
    q_diffs, q_levels = (
        np.linalg.qr(regress(y, *lagged_diffs)[1]).Q for y in (diffs[5:], levels[5:-1])
    )
    eigenvalues = np.linalg.svdvals(q_diffs.T @ q_levels) ** 2
    return [
        (value, -(len(levels) - 6) * np.log(1 - eigenvalues[rank:]).sum())
        for rank, value in enumerate(eigenvalues)
    ]


def holt_winters(
    x, alpha, beta, gamma, phi, period=24, multiply=False, steps=24, compound=False
):
    """Return one-step-ahead fitted values followed by forecasts.

    The result is empty if a multiplicative model encounters a non-positive level or observation.
    """
    reseasonalise, remove_component = (
        (np.multiply, np.divide) if multiply else (np.add, np.subtract)
    )
    head = x[: min(5, len(x) // period) * period]
    half_period = period // 2
    moving_averages = {
        t: (
            head[t - half_period : t + half_period].mean()
            + head[t - half_period + 1 : t + half_period + 1].mean()
        )
        / 2
        for t in range(half_period, len(head) - half_period)
    }
    seasonals = np.array(
        [
            np.mean(
                [
                    remove_component(x[t], m)
                    for t, m in moving_averages.items()
                    if t % period == p
                ]
            )
            for p in range(period)
        ]
    )
    seasonals = remove_component(seasonals, seasonals.mean())
    trend, level = np.polyfit(np.arange(1, 11), list(moving_averages.values())[:10], 1)
    trend = 1 + trend / level if compound else trend
    fitted = []
    for t, value in enumerate(x):
        damped = trend**phi if compound else phi * trend
        base = level * damped if compound else level + damped
        seasonal = seasonals[t % period]
        fitted.append(reseasonalise(base, seasonal))
        new_level = alpha * remove_component(value, seasonal) + (1 - alpha) * base
        if (multiply or compound) and min(value, level, base, new_level) <= 0:
            return np.zeros(0)
        level, trend = (
            new_level,
            beta * (new_level / level if compound else new_level - level)
            + (1 - beta) * damped,
        )
        seasonals[t % period] = (
            gamma * remove_component(value, base) + (1 - gamma) * seasonal
        )
    damping_sums = np.cumsum(phi ** np.arange(1, steps + 1))
    base_forecasts = (
        level * trend**damping_sums if compound else level + trend * damping_sums
    )
    return np.array(
        [
            *fitted,
            *reseasonalise(
                base_forecasts, seasonals[(len(x) + np.arange(steps)) % period]
            ),
        ]
    )
