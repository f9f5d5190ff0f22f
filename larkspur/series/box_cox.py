"""The Box-Cox power transform, fitted per series."""

import numpy as np

from larkspur.plans.lookup import join_lookup
from larkspur.plans.workspace import materialize
from larkspur.series.panel import SERIES, Panel, SeriesChunk

# The per-series columns that `box_cox_transform` adds and `undo_box_cox` reads. `box_cox` is the exponent.
BOX_COX_COLUMNS = ["box_cox", "_log_unit", "_greatest"]

_EXPONENTS = np.linspace(-2, 2, 101)


def box_cox_transform(panel: Panel, rescale: bool = True) -> Panel:
    """Apply the Box-Cox transform to each series, using its maximum likelihood exponent in [-2, 2].

    Series that are constant or contain non-positive values are dropped.

    `rescale` first divides each series by its geometric mean. This only shifts and scales the result, and avoids
    precision loss when large values are raised to extreme exponents.
    """
    value, (name,) = panel.value, panel.variables
    agg_exprs = {
        "_least": f"min({value})",
        "_greatest": f"max({value})",
        "_mean_log": f"avg(ln({value}))",
    }
    valid_panel = (
        panel.with_totals(agg_exprs)
        .where("_least > 0 AND _least < _greatest")
        .map(materialize)
    )
    exponents = (
        valid_panel.derive({name: f"ln({value}) - _mean_log"})
        .reduce(_compute_segment_moments, _fit_mle_exponent, ["box_cox"])
        .drop("n")
    )
    fitted = valid_panel.map(lambda df: join_lookup(df, exponents, [SERIES]))
    log_expr = f"(ln({value}) - _log_unit)"
    transform_expr = (
        f"coalesce(try_divide(expm1(box_cox * {log_expr}), box_cox), {log_expr})"
    )
    return fitted.derive({"_log_unit": "_mean_log" if rescale else "0D"}).derive(
        {name: transform_expr}
    )


def undo_box_cox(value: str) -> str:
    """Return a SQL expression that applies the inverse Box-Cox transform to `value`.

    Forecasts can fall outside the transform's range. Values below it map to 0; values above it map to the series maximum.
    """
    inverse_expr = f"exp(_log_unit + coalesce(try_divide(log1p(box_cox * {value}), box_cox), {value}))"
    return (
        f"IF(box_cox * {value} <= -1, IF(box_cox > 0, 0D, _greatest), {inverse_expr})"
    )


def _compute_segment_moments(stretch: SeriesChunk) -> np.ndarray:
    exponents = np.where(np.abs(_EXPONENTS) < 1e-9, 1e-9, _EXPONENTS)
    transformed = np.expm1(stretch.values * exponents) / exponents
    return np.concatenate([transformed.sum(axis=0), (transformed**2).sum(axis=0)])


def _fit_mle_exponent(moments: np.ndarray, n: int) -> list[list[float]]:
    """Estimate the exponent by grid search, refined with parabolic interpolation.

    When the geometric mean is 1, maximizing the normal likelihood is equivalent to minimizing the variance.
    """
    means, mean_squares = moments.reshape(2, -1) / n
    loss = np.log(np.maximum(mean_squares - means**2, 1e-300))
    mid_idx = np.clip(loss.argmin(), 1, len(loss) - 2)
    left_loss, mid_loss, right_loss = loss[mid_idx - 1 : mid_idx + 2]
    if left_loss + right_loss <= 2 * mid_loss:
        return [[_EXPONENTS[loss.argmin()]]]
    shift = (left_loss - right_loss) / (2 * (left_loss + right_loss - 2 * mid_loss))
    return [[np.interp(mid_idx + shift, np.arange(len(loss)), _EXPONENTS)]]
