"""Fit smoothing models by minimising the squared one-step-ahead error with Levenberg-Marquardt.

The parameter vector is the four smoothing weights followed by the initial state. Each iteration needs only the Gram
matrix of the residuals and their Jacobian. A short series computes it in one task. A long series is split into chunks
(segments) that also return the Jacobian of their final state, so their Gram matrices can be composed into that of the
whole series. Series of any length therefore use the same objective and the same update steps.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from larkspur.operators.aggregation import aggregate
from larkspur.operators.sets import union_all
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.lookup import join_lookup
from larkspur.plans.matrices import ragged_to_arrow, ragged_to_numpy
from larkspur.plans.workspace import materialize
from larkspur.series.panel import SERIES
from larkspur.series.recurrence import ModelComponents, iter_padded_batches

# Bounds for the estimates of alpha, beta, gamma and phi.
_WEIGHT_LOWER_BOUNDS = (0.0, 0.0, 0.0, 0.8)
_WEIGHT_UPPER_BOUNDS = (1.0, 1.0, 1.0, 0.995)
N_WEIGHTS = len(_WEIGHT_LOWER_BOUNDS)

_DAMPING_FACTORS = 10.0 ** np.arange(-6, 3)
_MAX_ITERATIONS = 40
_MIN_IMPROVEMENT = 1e-6
_SEGMENTS_PER_CHAIN = 64


def estimate(
    form: ModelComponents,
    values: np.ndarray,
    lengths: np.ndarray,
    initial_params: np.ndarray,
) -> np.ndarray:
    """Fit each series (column) in `values` from `initial_params` and return one row of parameters per series."""
    best_params = initial_params.copy()
    active = np.arange(len(lengths))
    for _ in range(_MAX_ITERATIONS):
        batch = values[: lengths[active[0]], active], lengths[active]
        gram = _linearize(form, *batch, best_params[active]).gram
        trials = _propose_steps(form, best_params[active], gram)
        losses = (_run_trials(form, *batch, trials)[0] ** 2).sum(axis=2)
        improved = losses.min(axis=1) < gram[:, 0, 0]
        best_params[active[improved]] = trials[
            improved, losses.argmin(axis=1)[improved]
        ]
        active = active[losses.min(axis=1) < (1 - _MIN_IMPROVEMENT) * gram[:, 0, 0]]
        if not len(active):
            break
    return best_params


def estimate_over_stretches(
    chunks: DataFrame, forms: Sequence[ModelComponents]
) -> DataFrame:
    """Return the `best` parameters per series and `model`, given each chunk's `points` and current `parameters`.

    Each iteration evaluates all its trials in one pass. Chunks after the first keep their current initial state, and
    composition corrects for that only to first order, so rerun from the result if the parameters have moved far.
    """
    fit_keys, (max_chunk_index,) = [SERIES, "model"], collect_aggregates(
        chunks, ["max(stretch)"]
    )
    active_fits = chunks.where("stretch = 0").selectExpr(
        *fit_keys,
        "parameters AS trials",
        "concat(array(double('inf')), parameters) AS record",
    )
    finished_fits = [active_fits.limit(0)]
    for _ in range(_MAX_ITERATIONS + 1):
        if active_fits.isEmpty():
            break
        linearized = join_lookup(chunks, active_fits, fit_keys, "inner").withColumn(
            "probes", _linearize_segments(forms)
        )
        for _ in range(
            0,
            max(max_chunk_index, 1).bit_length(),
            _SEGMENTS_PER_CHAIN.bit_length() - 1,
        ):
            blocks = linearized.withColumn(
                "block", expr(f"stretch div {_SEGMENTS_PER_CHAIN}")
            )
            agg_exprs = {name: f"first({name})" for name in ("trials", "record")}
            agg_exprs["probes"] = (
                "flatten(sort_array(collect_list(struct(stretch, probes))).probes)"
            )
            linearized = aggregate(
                blocks, [*fit_keys, "block"], agg_exprs
            ).withColumnRenamed("block", "stretch")
            linearized = linearized.withColumn(
                "probes",
                _apply_per_row(_compose_linearizations, forms, "trials", "probes"),
            )
        updates = linearized.select(
            *fit_keys,
            "record",
            _apply_per_row(
                _update_search_state, forms, "trials", "probes", "record"
            ).alias("next"),
        )
        updated_fits = materialize(updates).selectExpr(
            *fit_keys,
            "slice(next, size(record) + 1, size(next)) AS trials",
            "slice(next, 1, size(record)) AS record",
        )
        finished_fits.append(updated_fits.where("size(trials) = 0"))
        active_fits = updated_fits.where("size(trials) > 0")
    return union_all([*finished_fits, active_fits]).selectExpr(
        *fit_keys, "slice(record, 2, size(record)) AS best"
    )


class _Linearization(NamedTuple):
    """First-order approximations of chunks around their parameters, batched along the first axis.

    For z = (1, parameter change), the squared error is z' `gram` z and the final state is z' `end`.
    """

    start: np.ndarray
    gram: np.ndarray
    end: np.ndarray

    def then(self, next_chunk: Self) -> Self:
        """Compose with the next chunk, using this chunk's final state as its initial state."""
        transition = np.tile(np.eye(self.gram.shape[1]), (len(self.gram), 1, 1))
        transition[:, :, 1 + N_WEIGHTS :] = self.end
        transition[:, 0, 1 + N_WEIGHTS :] -= next_chunk.start
        return _Linearization(
            self.start,
            self.gram + transition @ next_chunk.gram @ transition.swapaxes(1, 2),
            transition @ next_chunk.end,
        )

    def packed(self) -> np.ndarray:
        return np.hstack([field.reshape(len(field), -1) for field in self])

    @classmethod
    def unpacked(cls, form: ModelComponents, rows: np.ndarray) -> Self:
        n_states = 2 + form.period
        size = 1 + N_WEIGHTS + n_states
        start, gram, end = np.split(rows, [n_states, n_states + size**2], axis=1)
        return cls(start, gram.reshape(-1, size, size), end.reshape(-1, size, n_states))


def _run_trials(
    form: ModelComponents, values: np.ndarray, lengths: np.ndarray, trials: np.ndarray
) -> list[np.ndarray]:
    """Return the residuals and final states for `trials` of shape (series, trials, parameters)."""
    flat_params = trials.reshape(-1, trials.shape[2]).T.copy()
    actual = np.repeat(values, trials.shape[1], axis=1)
    estimates, end_states = form.run(
        actual,
        np.repeat(lengths, trials.shape[1]),
        flat_params[:N_WEIGHTS],
        flat_params[N_WEIGHTS:],
    )
    residuals = np.nan_to_num(actual - estimates, nan=1e50).clip(-1e50, 1e50)
    return [array.T.reshape(*trials.shape[:2], -1) for array in (residuals, end_states)]


def _linearize(
    form: ModelComponents, values: np.ndarray, lengths: np.ndarray, params: np.ndarray
) -> _Linearization:
    n_params = params.shape[1]
    step_sizes = 1e-6 * np.maximum(np.abs(params), 1e-2)
    if not form.needs_positive:
        # Residuals are linear in the initial state, so a large step gives the same derivative with far less round-off.
        step_sizes[:, N_WEIGHTS:] = np.abs(params).max(axis=1, keepdims=True)
    perturbed = (
        params[:, None] + np.eye(n_params + 1, n_params, -1) * step_sizes[:, None]
    )
    residuals, end_states = _run_trials(form, values, lengths, perturbed)
    for array in (residuals, end_states):
        array[:, 1:] = (array[:, 1:] - array[:, :1]) / step_sizes[:, :, None]
    return _Linearization(
        params[:, N_WEIGHTS:], residuals @ residuals.swapaxes(1, 2), end_states
    )


def _propose_steps(
    form: ModelComponents, params: np.ndarray, gram: np.ndarray
) -> np.ndarray:
    """Return trial parameters per series and damping factor. Parameters at an active bound are held fixed."""
    has_trend = bool(form.trend)
    has_season = bool(form.season)
    in_model = np.array(
        [
            True,
            has_trend,
            has_season,
            has_trend,
            True,
            has_trend,
            *[has_season] * form.period,
        ]
    )
    lower = np.concatenate([_WEIGHT_LOWER_BOUNDS, np.full(2 + form.period, -np.inf)])
    upper = np.concatenate([_WEIGHT_UPPER_BOUNDS, np.full(2 + form.period, np.inf)])

    neg_gradient = -gram[:, 0, 1:]
    hessian = gram[:, 1:, 1:]
    is_free = in_model & ~(
        (params <= lower) & (neg_gradient < 0) | (params >= upper) & (neg_gradient > 0)
    )
    jacobian_norms = np.sqrt(np.einsum("lpp->lp", hessian))
    scale = is_free / np.where(jacobian_norms > 0, jacobian_norms, np.inf)
    eigvals, eigvecs = np.linalg.eigh(hessian * scale[:, None] * scale[:, :, None])
    step_coeffs = np.einsum("lpa,lp->la", eigvecs, neg_gradient * scale)[:, None] / (
        eigvals[:, None] + _DAMPING_FACTORS[:, None]
    )
    trials = params[:, None] + step_coeffs @ eigvecs.swapaxes(1, 2) * scale[:, None]
    return np.where(in_model, trials.clip(lower, upper), trials)


def _linearize_segments(forms: Sequence[ModelComponents]) -> Column:
    """Compute a chunk's packed `_Linearization` per trial. Only the first chunk uses the trial's initial state."""

    @arrow_udf("array<double>")
    def linearize_udf(
        model_ids: pa.Array,
        chunk_indices: pa.Array,
        points: pa.Array,
        current_params: pa.Array,
        trials: pa.Array,
    ) -> pa.Array:
        points, runs = ragged_to_numpy(points), []
        for row, (chunk_params, row_trials) in enumerate(
            zip(ragged_to_numpy(current_params), ragged_to_numpy(trials))
        ):
            n_shared = N_WEIGHTS if chunk_indices[row].as_py() else len(chunk_params)
            runs += [
                (row, np.append(trial[:n_shared], chunk_params[n_shared:]))
                for trial in row_trials.reshape(-1, len(chunk_params))
            ]
        row_indices, packed = np.array([row for row, _ in runs]), {}
        for model_id in np.unique(model_ids):
            model_runs = np.flatnonzero(model_ids.to_numpy()[row_indices] == model_id)
            batch_limit = 2_000_000 // (forms[model_id].period + 10)
            for batch_indices, values, lengths in iter_padded_batches(
                [points[row] for row in row_indices[model_runs]], batch_limit
            ):
                params = np.array([runs[run][1] for run in model_runs[batch_indices]])
                with np.errstate(all="ignore"):
                    packed |= zip(
                        model_runs[batch_indices],
                        _linearize(forms[model_id], values, lengths, params).packed(),
                    )
        runs_by_row = np.split(
            np.arange(len(runs)), np.flatnonzero(np.diff(row_indices)) + 1
        )
        return ragged_to_arrow(
            [
                np.concatenate([packed[run] for run in row_runs])
                for row_runs in runs_by_row
            ]
        )

    return linearize_udf("model", "stretch", "points", "parameters", "trials")


def _apply_per_row(
    func: Callable[..., np.ndarray], forms: Sequence[ModelComponents], *columns: str
) -> Column:
    @arrow_udf("array<double>")
    def apply_udf(*batch: pa.Array) -> pa.Array:
        rows = zip(batch[0].to_pylist(), *map(ragged_to_numpy, batch[1:]))
        with np.errstate(all="ignore"):
            return ragged_to_arrow(
                [func(forms[model_id], *arrays).ravel() for model_id, *arrays in rows]
            )

    return apply_udf("model", *columns)


def _compose_linearizations(
    form: ModelComponents, trials: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    n_params = N_WEIGHTS + 2 + form.period
    packed_chunks = probes.reshape(
        -1,
        len(trials) // n_params,
        (n_params + 1) ** 2 + (n_params + 2) * (n_params - N_WEIGHTS),
    )
    return reduce(
        _Linearization.then,
        (_Linearization.unpacked(form, chunk) for chunk in packed_chunks),
    ).packed()


def _update_search_state(
    form: ModelComponents, trials: np.ndarray, probes: np.ndarray, record: np.ndarray
) -> np.ndarray:
    """Return the updated `record` (lowest loss and its parameters), followed by new trials if the loss fell enough."""
    trials = trials.reshape(-1, len(record) - 1)
    gram = _Linearization.unpacked(form, probes.reshape(len(trials), -1)).gram
    losses = np.where(np.isfinite(gram).all(axis=(1, 2)), np.abs(gram[:, 0, 0]), np.inf)
    best_index = [losses.argmin()]
    if not losses.min() < (1 - _MIN_IMPROVEMENT) * record[0]:
        return (
            np.append(losses[best_index], trials[best_index])
            if losses.min() < record[0]
            else record
        )
    return np.concatenate(
        [
            losses[best_index],
            *trials[best_index],
            _propose_steps(form, trials[best_index], gram[best_index]).ravel(),
        ]
    )
