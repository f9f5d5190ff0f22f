"""Exponential smoothing with level, trend and seasonality, using fixed or estimated parameters."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, concat, expr, flatten, lit, when

from larkspur.functions.quoting import literal, sql_literals
from larkspur.functions.temporal import to_micros
from larkspur.operators.aggregation import aggregate
from larkspur.operators.sets import union_all
from larkspur.plans.groups import GroupsBySize
from larkspur.plans.layout import core_count, repeat_rows
from larkspur.plans.lookup import join_lookup
from larkspur.plans.matrices import ragged_to_arrow, ragged_to_numpy
from larkspur.plans.workspace import materialize
from larkspur.series.box_cox import BOX_COX_COLUMNS, box_cox_transform, undo_box_cox
from larkspur.series.estimation import N_WEIGHTS, estimate, estimate_over_stretches
from larkspur.series.panel import SERIES, TIME, Panel
from larkspur.series.recurrence import (
    MULTIPLICATIVE,
    ModelComponents,
    iter_padded_batches,
)
from larkspur.settings import GROUP_ROWS

SMOOTHING_PARAMS = ("alpha", "beta", "gamma", "phi")

# RMSE values within this tolerance count as tied when ranking models.
RMSE_TOLERANCE = 1e-6

_RUN_FIELDS = ("estimates", "start", "state", "weights", "squared_error")
_FINAL_STATE_COLUMNS = ("last_time", "state", "weights")
_NULL_ARRAY = "CAST(NULL AS array<double>)"
_IS_VALID_RUN = "size(run.state) > 0 AND NOT isnan(get(run.squared_error, 0))"

# For long series, the search restarts from its last result until no smoothing parameter changes by more than this.
_PARAM_TOLERANCE = 0.01
_MAX_SEARCHES = 4

# Each task vectorizes over its chunks, so prefer many chunks per task once every core has work.
_CHUNKS_PER_TASK = 128


@dataclass(frozen=True)
class SmoothingModel:
    """A model specification. `alpha`, `beta` and `gamma` smooth the level, trend and season; `phi` damps the trend.

    If `alpha` is None, all four parameters and the initial state are estimated per series by minimizing the squared
    one-step-ahead error.
    """

    form: ModelComponents = ModelComponents()
    alpha: float | None = None
    beta: float = 0.0
    gamma: float = 0.0
    phi: float = 1.0


def smooth(
    panel: Panel,
    models: Mapping[str, SmoothingModel],
    steps: int | str = 0,
    box_cox: bool = False,
) -> DataFrame:
    """Fit each `model` to each series and forecast `steps` ahead, given as a number or a per-series column.

    Rows of `kind` 'fit' hold a point's `actual` value and its one-step-ahead `estimate`. Rows of kind 'forecast' have
    a 1-based `step` and extend the series at the interval between its first two points. Every row includes the
    smoothing parameters. A series produces no rows for a model if it is too short, or if the model is multiplicative
    and the series is not strictly positive. With `box_cox`, positive series are fitted after the Box-Cox transform
    that brings them closest to normal; its lambda is reported and results are returned in the original units.
    """
    carry_cols = ["_spacing", "_steps"]
    if box_cox:
        panel = box_cox_transform(
            panel,
            rescale=not any(model.form.needs_positive for model in models.values()),
        )
        carry_cols += BOX_COX_COLUMNS
    spacing = F.sum(when(F.col("t") <= 2, to_micros(TIME) * (2 * F.col("t") - 3)))
    with_spacing = panel.with_totals({"_spacing": spacing}).derive(
        {"_steps": f"int({steps})"}
    )
    runs = _run_models(
        with_spacing, list(models.values()), carry_cols, keep_estimates=True
    )

    def explode_whole_series(series_df: DataFrame) -> DataFrame:
        # Zipping with a longer array pads with nulls, which become the forecast rows.
        exploded = _explode_points(series_df, "size(points) + _steps")
        return exploded.selectExpr("*", "greatest(pos + 1 - length, 0) AS step")

    def explode_chunks(chunks: DataFrame) -> DataFrame:
        final_states = (
            _with_final_state(chunks)
            .where("owned + length = n")
            .select(SERIES, "model", *carry_cols, *_FINAL_STATE_COLUMNS)
        )
        forecasts = (
            repeat_rows(final_states, "_steps")
            .selectExpr("*", "int(copy) AS step")
            .drop("copy")
        )
        return union_all(
            [_explode_points(chunks, "0").withColumn("step", lit(0)), forecasts]
        )

    inverse_transform = undo_box_cox if box_cox else str
    points = runs.map(explode_whole_series, explode_chunks).rows()
    return points.selectExpr(
        SERIES,
        f"array({sql_literals(models)})[model] AS model",
        f"IF(step = 0, point.times, timestampadd(MICROSECOND, step * _spacing, last_time)) AS {TIME}",
        "IF(step = 0, 'fit', 'forecast') AS kind",
        "nullif(step, 0) AS step",
        f"{inverse_transform('point.points')} AS actual",
        inverse_transform(
            f"IF(step = 0, point.estimates, {_forecast_sql(list(models.values()))})"
        )
        + " AS estimate",
        *(f"weights[{i}] AS {name}" for i, name in enumerate(SMOOTHING_PARAMS)),
        *(["box_cox"] if box_cox else []),
    )


def smoothing_grid_search(
    panel: Panel,
    forms: Sequence[ModelComponents],
    alphas: Sequence[float],
    betas: Sequence[float] = (0.0,),
    gammas: Sequence[float] = (0.0,),
    phis: Sequence[float] = (1.0,),
) -> DataFrame:
    """Compute the one-step-ahead `rmse` of each model form and parameter combination; flag the `best` per series."""
    models = [
        SmoothingModel(*combination)
        for combination in product(forms, alphas, betas, gammas, phis)
    ]
    runs = _run_models(panel, models, [], keep_estimates=False).rows()
    param_aggs = {
        name: f"first(run.weights[{i}])" for i, name in enumerate(SMOOTHING_PARAMS)
    }
    scores = aggregate(
        runs,
        [SERIES, "model"],
        {**param_aggs, "rmse": "sqrt(sum(run.squared_error[0]) / first(n))"},
    )
    labelled_scores = scores.selectExpr(
        SERIES,
        f"string(array({sql_literals(model.form.trend for model in models)})[model]) AS trend_type",
        f"string(array({sql_literals(model.form.season for model in models)})[model]) AS season_type",
        f"array({sql_literals(model.form.period for model in models)})[model] AS period",
        *SMOOTHING_PARAMS,
        "rmse",
    )
    return _with_best_flag(labelled_scores)


def compare_models(
    panel: Panel,
    models: Mapping[str, SmoothingModel],
    steps: int,
    box_cox: bool = False,
) -> DataFrame:
    """Return each model's `forecast` per `step`, with its in-sample `rmse` in original units and a `best` flag."""
    summary_aggs = {
        "rmse": "sqrt(avg(pow(actual - estimate, 2)))",
        "forecasts": f"collect_list(struct(step, {TIME}, estimate AS forecast)) FILTER (WHERE kind = 'forecast')",
    }
    fits = _with_best_flag(
        aggregate(
            smooth(panel, models, steps, box_cox), [SERIES, "model"], summary_aggs
        )
    )
    return fits.selectExpr(SERIES, "model", "inline(forecasts)", "rmse", "best")


def _with_best_flag(fits: DataFrame) -> DataFrame:
    return fits.withColumn(
        "best",
        F.col("rmse")
        <= F.min("rmse").over(Window.partitionBy(SERIES)) + RMSE_TOLERANCE,
    )


def _with_final_state(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "*",
        "size(points) AS length",
        "element_at(times, -1) AS last_time",
        "run.state",
        "run.weights",
    )


def _explode_points(runs: DataFrame, min_rows_sql: str) -> DataFrame:
    zipped = (
        f"arrays_zip(times, points, run.estimates, array_repeat(0, {min_rows_sql}))"
    )
    return _with_final_state(runs).selectExpr(
        "*", f"posexplode({zipped}) AS (pos, point)"
    )


def _forecast_sql(models: Sequence[SmoothingModel]) -> str:
    """Build the SQL expression that forecasts `step` points ahead from a run's final state."""
    level = "state[0]"
    trend = "state[1]"
    phi = "weights[3]"
    damped_steps = (
        f"coalesce(try_divide({phi} * (1 - pow({phi}, step)), 1 - {phi}), step)"
    )
    additive = f"{level} + {trend} * {damped_steps}"
    multiplicative = f"{level} * pow({trend}, {damped_steps})"
    cases = []
    for model_id, model in enumerate(models):
        base = multiplicative if model.form.trend == MULTIPLICATIVE else additive
        season = f"state[2 + pmod(step - 1, {model.form.period})]"
        cases.append(
            f"WHEN {model_id} THEN ({base}) {'*' if model.form.season == MULTIPLICATIVE else '+'} {season}"
        )
    return f"CASE model {' '.join(cases)} END"


def _run_models(
    panel: Panel,
    models: Sequence[SmoothingModel],
    carry_cols: Sequence[str],
    keep_estimates: bool,
) -> GroupsBySize:
    """Run every model on the packed series, adding a `model` index and a `run` struct of `_RUN_FIELDS`."""
    fit_col, rerun_col = (
        _build_run_column(models, keep_estimates, allow_estimation)
        for allow_estimation in (True, False)
    )

    def run_first_pass(chunks: DataFrame, run_col: Column) -> DataFrame:
        min_lengths = f"posexplode(array({sql_literals(model.form.shortest for model in models)})) AS (model, _shortest)"
        per_model = (
            chunks.selectExpr("*", min_lengths)
            .where("n >= _shortest")
            .drop("_shortest")
        )
        return per_model.selectExpr(
            "*", f"{_NULL_ARRAY} AS handed", f"{_NULL_ARRAY} AS agreed"
        ).withColumn("run", run_col)

    # Smaller chunks let each task vectorize over more of them at once.
    chunk_size = max(
        GROUP_ROWS.of(panel.rows()) // 8,
        *(4 * model.form.starting_points for model in models),
    )
    return panel.packed(carry=carry_cols, length=chunk_size).map(
        lambda short_series: run_first_pass(short_series, fit_col).where(_IS_VALID_RUN),
        lambda long_series: _fit_chunks(
            run_first_pass(long_series, rerun_col), rerun_col, models, chunk_size
        ),
    )


def _fit_chunks(
    initial_runs: DataFrame,
    run_col: Column,
    models: Sequence[SmoothingModel],
    chunk_size: int,
) -> DataFrame:
    """Combine the independent first-pass chunk runs of long series into one fit per series and model."""
    fit_keys = [SERIES, "model"]
    forms = [model.form for model in models]
    ids_to_estimate = [
        model_id for model_id, model in enumerate(models) if model.alpha is None
    ]

    def drop_failed_fits(runs: DataFrame, condition: str) -> DataFrame:
        failed_fits = (
            runs.where(f"NOT coalesce({condition}, false)").select(*fit_keys).distinct()
        )
        return join_lookup(runs, failed_fits, fit_keys, "anti")

    runs = _rerun_until_converged(
        drop_failed_fits(materialize(initial_runs), "size(run.state) > 0"),
        run_col,
        forms,
        chunk_size,
    )
    for _ in range(_MAX_SEARCHES if ids_to_estimate else 0):
        current_runs = runs.where(F.col("model").isin(ids_to_estimate))
        current_runs = current_runs.withColumn(
            "parameters", concat("run.weights", "run.start")
        )
        best_params = estimate_over_stretches(
            current_runs.select(*fit_keys, "stretch", "points", "parameters"), forms
        )
        updates = {
            "agreed": expr(f"coalesce(slice(best, 1, {N_WEIGHTS}), agreed)"),
            "handed": expr(
                f"coalesce(IF(stretch = 0, slice(best, {N_WEIGHTS + 1}, size(handed)), NULL), handed)"
            ),
        }
        restarted = (
            join_lookup(runs, best_params, fit_keys)
            .withColumns(updates)
            .drop("best")
            .withColumn("run", run_col)
        )
        runs = _rerun_until_converged(
            materialize(restarted), run_col, forms, chunk_size
        )
        deltas = f"zip_with(agreed, slice(best, 1, {N_WEIGHTS}), (before, after) -> abs(after - before))"
        if (
            current_runs.where("stretch = 0")
            .join(best_params, fit_keys)
            .where(f"array_max({deltas}) > {_PARAM_TOLERANCE}")
            .isEmpty()
        ):
            break
    return (
        drop_failed_fits(runs, _IS_VALID_RUN)
        if any(form.needs_positive for form in forms)
        else runs
    )


def _rerun_until_converged(
    runs: DataFrame, run_col: Column, forms: Sequence[ModelComponents], chunk_size: int
) -> DataFrame:
    """Rerun all chunks from refined initial states until each starts from the previous chunk's final state.

    The result then matches a single sequential run. A model whose dependence on the initial state decays quickly
    needs two or three passes. Other models need one pass per block of chunks if additive, and one per chunk otherwise.
    """
    fit_keys = [SERIES, "model"]
    chunk_keys = [SERIES, "model", "stretch"]
    runs = runs.withColumn("agreed", F.col("run.weights"))
    chunks = runs.drop("handed", "run")
    n_cores = core_count(runs)
    n_partitions = n_cores * (1 + runs.count() // (n_cores * _CHUNKS_PER_TASK))
    partition_id = expr(f"int(pmod(bigint(hash({SERIES})) + stretch, {n_partitions}))")
    tolerance = f"{literal(1e-11)} * array_max(transform(ended, x -> abs(x)))"
    converged = f"forall(zip_with(handed, ended, (a, b) -> a <=> b OR abs(a - b) <= {tolerance}), close -> close)"
    while True:
        # Repartition after the join, which may broadcast the chunks into the initial states' single partition.
        initialized = chunks.join(
            _refine_initial_states(runs, forms, chunk_size), chunk_keys
        ).repartitionById(n_partitions, partition_id)
        runs = materialize(initialized.withColumn("run", run_col))
        prev_states = runs.selectExpr(
            *fit_keys, "stretch + 1 AS stretch", "run.state AS ended"
        )
        if (
            runs.select(*chunk_keys, "handed")
            .join(prev_states, chunk_keys)
            .where(f"NOT coalesce({converged}, false)")
            .isEmpty()
        ):
            return runs


def _refine_initial_states(
    runs: DataFrame, forms: Sequence[ModelComponents], chunk_size: int
) -> DataFrame:
    """Return each chunk's next initial state as `handed`.

    This is the previous chunk's final state, corrected for the pending change to that chunk's own initial state.
    """

    @arrow_udf("array<double>")
    def chain_states(
        model_ids: pa.Array, params: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        fits = zip(model_ids.to_pylist(), *map(ragged_to_numpy, (params, starts, ends)))
        with np.errstate(all="ignore"):
            return ragged_to_arrow(
                [
                    forms[model_id].chained_starts(chunk_size, *fit).ravel()
                    for model_id, *fit in fits
                ]
            )

    # Collect only the states, in blocks of chunks, to bound the size of each group.
    blocks = runs.withColumn("block", expr(f"stretch div {GROUP_ROWS.of(runs)}"))
    sorted_states = {
        "links": "sort_array(collect_list(struct(stretch, run.start AS start, run.state AS state)))"
    }
    block_states = aggregate(
        blocks, [SERIES, "model", "agreed", "block"], sorted_states
    ).select(
        SERIES,
        "model",
        expr("links[0].stretch AS first"),
        expr("size(links[0].start) AS width"),
        chain_states(
            "model", "agreed", flatten("links.start"), flatten("links.state")
        ).alias("starts"),
    )
    exploded = block_states.selectExpr(
        "*", "explode(sequence(int(first > 0), int(size(starts) div width) - 1)) AS i"
    )
    return exploded.selectExpr(
        SERIES,
        "model",
        "first + i AS stretch",
        "slice(starts, i * width + 1, width) AS handed",
    )


def _build_run_column(
    models: Sequence[SmoothingModel], keep_estimates: bool, allow_estimation: bool
) -> Column:
    """Build a UDF column that runs each row's model over its points.

    Uses the initial state in `handed` and the smoothing parameters in `agreed`, if set. Rows that are invalid for
    their model get empty arrays.
    """

    @arrow_udf(", ".join(f"{name} array<double>" for name in _RUN_FIELDS))
    def run(
        points: pa.Array,
        starts: pa.Array,
        params: pa.Array,
        model_ids: pa.Array,
        chunk_ids: pa.Array,
    ) -> pa.Array:
        series, starts, params = map(ragged_to_numpy, (points, starts, params))
        model_ids, chunk_ids = model_ids.to_numpy(), chunk_ids.to_numpy()
        results = [[np.zeros(0)] * len(_RUN_FIELDS)] * len(series)
        with np.errstate(all="ignore"):
            if len(starts[0]):
                specs = list(map(_RunSpec, series, starts, params))
            else:
                specs = [
                    _initial_run_spec(models[model_id], *row)
                    for model_id, *row in zip(model_ids, series, chunk_ids == 0)
                ]
            for model_id, model in enumerate(models):
                rows = [
                    row
                    for row in np.flatnonzero(model_ids == model_id)
                    if specs[row] is not None
                ]
                estimate_params = model.alpha is None and allow_estimation
                for index, result in _run_batch(
                    model.form,
                    [specs[row] for row in rows],
                    estimate_params,
                    keep_estimates,
                ):
                    results[rows[index]] = result
        return pa.StructArray.from_arrays(
            [ragged_to_arrow(field) for field in zip(*results)], names=_RUN_FIELDS
        )

    # The UDF is deterministic. Marking it otherwise stops the optimizer from re-evaluating it in a later filter.
    return run.asNondeterministic()("points", "handed", "agreed", "model", "stretch")


class _RunSpec(NamedTuple):
    values: np.ndarray
    start: np.ndarray
    weights: np.ndarray


def _initial_run_spec(
    model: SmoothingModel, values: np.ndarray, is_first_chunk: bool
) -> _RunSpec | None:
    """Return the spec for a chunk's first run, or None if the chunk is invalid for the model.

    Chunks after the first only need an approximate initial state.
    """
    form = model.form
    if form.needs_positive and values.min() <= 0:
        return None
    initial_state = (
        form.starting_state(values)
        if len(values) >= form.shortest
        else form.flat_state(values[0])
    )
    if form.trend == MULTIPLICATIVE and not (initial_state[:2] > 0).all():
        if is_first_chunk:
            return None
        initial_state = form.flat_state(values[0])
    fixed_params = [getattr(model, name) for name in SMOOTHING_PARAMS]
    return _RunSpec(
        values,
        initial_state,
        np.array(form.first_guess if model.alpha is None else fixed_params, float),
    )


def _run_batch(
    form: ModelComponents,
    specs: Sequence[_RunSpec],
    estimate_params: bool,
    keep_estimates: bool,
) -> Iterator[tuple]:
    """Run the model on each spec and yield the spec's index with its `_RUN_FIELDS` values."""
    max_values = 2_000_000 // (form.period + 10 if estimate_params else 1)
    for indices, values, lengths in iter_padded_batches(
        [spec.values for spec in specs], max_values
    ):
        params = np.column_stack([specs[index].weights for index in indices])
        starts = np.column_stack([specs[index].start for index in indices])
        if estimate_params:
            params, starts = np.split(
                estimate(form, values, lengths, np.vstack([params, starts]).T).T,
                [N_WEIGHTS],
            )
        estimates, ends = form.run(values, lengths, params, starts)
        squared_errors = ((values - estimates) ** 2).sum(axis=0, keepdims=True)
        for col, index in enumerate(indices):
            fitted_values = estimates[: lengths[col] * keep_estimates, col].copy()
            yield index, (
                fitted_values,
                starts[:, col],
                ends[:, col],
                params[:, col],
                squared_errors[:, col],
            )
