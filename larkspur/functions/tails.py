"""Tail probabilities for the distributions used in statistical tests.

The functions accept scalars or arrays. The incomplete gamma and beta functions use the series and continued
fractions from Abramowitz and Stegun, "Handbook of Mathematical Functions", 6.5.29, 6.5.31 and 26.5.8.
"""

import math
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from larkspur.functions.arithmetic import as_column

_TOLERANCE = 1e-15
_TINY = 1e-300


def normal_cdf(z: ArrayLike) -> np.ndarray:
    """Return P(Z <= z) for a standard normal variable."""
    return np.abs(np.greater(z, 0) - chi_square_tail(np.square(z), 1) / 2)


def binomial_cdf(successes: int, trials: int) -> float:
    """Return P(X <= successes) for X ~ Binomial(trials, 0.5)."""
    return sum(math.comb(trials, k) for k in range(successes + 1)) / 2**trials


def chi_square_tail(statistic: ArrayLike, dof: ArrayLike) -> np.ndarray:
    """Return P(X > statistic) for a chi-square variable, or 1 if `dof` is not positive."""

    def prefactor(a: np.ndarray, x: np.ndarray) -> np.ndarray:
        return np.exp(a * np.log(x) - x - _log_gamma(a))

    def eval_fraction(a: np.ndarray, x: np.ndarray) -> np.ndarray:
        return prefactor(a, x) / _continued_fraction(
            x + 1 - a, ((k * (a - k), x + 2 * k + 1 - a) for k in count(1))
        )

    def eval_series(a: np.ndarray, x: np.ndarray) -> np.ndarray:
        term, total, divisor = 1 / a, 1 / a, a + 1
        while (term > total * _TOLERANCE).any():
            term, divisor = term * x / divisor, divisor + 1
            total += term
        return np.maximum(1 - prefactor(a, x) * total, 0)

    a, x = np.broadcast_arrays(np.divide(dof, 2), np.divide(statistic, 2))
    tail_probs = np.select([(a <= 0) | (x <= 0), x == np.inf], [1.0, 0.0], np.nan)
    in_domain = (a > 0) & (x > 0) & (x < np.inf)
    for mask, method in (
        (in_domain & (x >= a + 1), eval_fraction),
        (in_domain & (x < a + 1), eval_series),
    ):
        tail_probs[mask] = method(a[mask], x[mask])
    return tail_probs[()]


def f_tail(
    statistic: ArrayLike, dof_numerator: ArrayLike, dof_denominator: ArrayLike
) -> np.ndarray:
    """Return P(X > statistic) for an F-distributed variable."""
    x = dof_denominator / (dof_denominator + dof_numerator * np.maximum(statistic, 0.0))
    return _regularised_incomplete_beta(x, dof_denominator / 2, dof_numerator / 2)


def correlation_p_value(r: ArrayLike, n: ArrayLike) -> np.ndarray:
    """Return the two-sided t-test p-value for a Pearson correlation over n >= 3 pairs."""
    return _regularised_incomplete_beta(1 - r * r, (n - 2) / 2, 0.5)


def probability(tail_fn: Callable[..., np.ndarray], *columns: Column | str) -> Column:
    """Apply a tail probability function to columns as an Arrow UDF; return null if any input is null."""

    @arrow_udf("double")
    def evaluate(*batch: pa.Array) -> pa.Array:
        values = np.array([column.to_numpy(zero_copy_only=False) for column in batch])
        is_valid = ~np.isnan(values).any(axis=0)
        results = np.zeros(values.shape[1])
        results[is_valid] = tail_fn(*values[:, is_valid])
        return pa.array(results, mask=~is_valid)

    return evaluate(*(as_column(column).cast("double") for column in columns))


def _regularised_incomplete_beta(
    x: ArrayLike, a: ArrayLike, b: ArrayLike
) -> np.ndarray:
    """Evaluate the regularised incomplete beta function I_x(a, b)."""
    x = np.clip(x, 0, 1)
    use_symmetry = x > (a + 1) / (a + b + 2)
    x, a, b = (
        np.where(use_symmetry, 1 - x, x),
        np.where(use_symmetry, b, a),
        np.where(use_symmetry, a, b),
    )

    def generate_terms():
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    with np.errstate(divide="ignore"):
        prefactor = np.exp(
            _log_gamma(a + b)
            - _log_gamma(a)
            - _log_gamma(b)
            + a * np.log(x)
            + b * np.log1p(-x)
        )
    return np.abs(
        use_symmetry
        - prefactor / a / _continued_fraction(np.ones_like(x), generate_terms())
    )


def _continued_fraction(
    b0: np.ndarray, terms: Iterable[tuple[ArrayLike, ArrayLike]]
) -> np.ndarray:
    """Evaluate b0 + a1 / (b1 + a2 / (b2 + ...)) with Lentz's method until every element converges."""
    value, c, d, is_unconverged = b0, b0, 0.0, True
    for numerator, denominator in terms:
        c = denominator + numerator / c + _TINY
        d = 1 / (denominator + numerator * d + _TINY)
        value = np.where(is_unconverged, value * (c * d), value)
        is_unconverged &= np.abs(c * d - 1) > _TOLERANCE
        if not is_unconverged.any():
            break
    return value


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma once per distinct value, since degrees of freedom have low cardinality."""
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    return np.array(list(map(math.lgamma, unique_values)))[inverse_indices].reshape(
        np.shape(values)
    )
