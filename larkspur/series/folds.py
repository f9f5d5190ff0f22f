"""Time series cross-validation splits.

Each split returns the panel's points with a zero-based index `place`, a `fold` and a `role`. Roles are computed from
the index and series length, so a series of any size is split without an extra shuffle. Series too short for a split
produce no rows; `find_unsplit_series` lists them.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr

from larkspur.functions.hashing import random_int
from larkspur.operators.aggregation import aggregate
from larkspur.operators.rowwise import derive
from larkspur.operators.sampling import fraction_of_count_sql
from larkspur.plans.ordering import shuffled_order
from larkspur.series.panel import SERIES, TIME, Panel


def holdout_size(test_fraction: float) -> str:
    """Return a SQL expression for the number of test points in `holdout_split`."""
    return fraction_of_count_sql("n", test_fraction, "up")


def holdout_split(panel: Panel, test_fraction: float = 0.3) -> DataFrame:
    """Create a single fold whose 'test' set is the last `test_fraction` of each series, rounded up."""
    return derive(
        _explode_folds(panel, 1),
        {"role": f"IF(place < n - {holdout_size(test_fraction)}, 'train', 'test')"},
    )


def blocked_folds(panel: Panel, n_folds: int = 5, gap: int = 0) -> DataFrame:
    """Split each series into consecutive 'test' blocks, labelling `gap` points on each side as 'gap'.

    If the length does not divide evenly, the first blocks get one extra point.
    """

    def block_start_sql(fold: str) -> str:
        return f"({fold}) * (n div {n_folds}) + least({fold}, n % {n_folds})"

    distance = f"greatest({block_start_sql('fold')} - place, place + 1 - ({block_start_sql('fold + 1')}))"
    role = f"CASE WHEN {distance} <= 0 THEN 'test' WHEN {distance} <= {gap} THEN 'gap' ELSE 'train' END"
    return derive(
        _explode_folds(panel.where(f"n >= {n_folds}"), n_folds), {"role": role}
    )


def sliding_folds(panel: Panel, n_folds: int = 5, gap: int = 0) -> DataFrame:
    """Create sliding-window folds, using each of the last `n_folds` blocks of n // (n_folds + 1) points as 'test'.

    The 'train' window has up to n // n_folds points and ends `gap` points before the block. Other points are dropped.
    """
    block_size = f"(n div {n_folds + 1})"
    origin = f"(n - ({n_folds} - fold) * {block_size})"
    in_training = (
        f"place < {origin} - {gap} AND place >= {origin} - {gap} - n div {n_folds}"
    )
    eligible = panel.where(f"{block_size} > 0 AND n - {n_folds} * {block_size} > {gap}")
    return _assign_roles(
        _explode_folds(eligible, n_folds),
        in_training,
        f"place >= {origin} AND place < {origin} + {block_size}",
    )


def purged_folds(
    panel: Panel, n_folds: int = 5, gap: int = 1, seed: int = 0
) -> DataFrame:
    """Create shuffled 'test' sets of `n_test` points. Other points within `gap` rows of a test point become 'gap'."""
    if n_folds > 64:
        raise ValueError("at most 64 folds are supported")

    def build_nearby_fold_bitmask(window: WindowSpec) -> dict[str, Column]:
        return {
            "_nearby": expr("bit_or(shiftleft(1L, _tested_in))").over(
                window.rowsBetween(-gap, gap)
            )
        }

    shuffled = panel.where(f"n >= {n_folds}").with_running_totals(
        {"_draw": "1"}, shuffled_order(seed, [SERIES, TIME])
    )
    assigned = shuffled.derive(
        {"_tested_in": f"int((_draw - 1) % {n_folds})"}
    ).with_frames(gap, gap, build_nearby_fold_bitmask)
    columns = {
        "n_test": f"n div {n_folds} + int(fold < n % {n_folds})",
        "role": "CASE WHEN _tested_in = fold THEN 'test' WHEN getbit(_nearby, fold) = 1 THEN 'gap' ELSE 'train' END",
    }
    return derive(_explode_folds(assigned, n_folds), columns).drop(
        "_draw", "_tested_in", "_nearby"
    )


def random_origin_folds(
    panel: Panel,
    n_folds: int = 5,
    train_fraction: float = 0.6,
    test_fraction: float = 0.1,
    gap: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Sample a random `origin` per fold. The 'train' window ends `gap` points before it and 'test' starts at it.

    Training starts `train_fraction` of the series before the origin, and the test window is one point shorter than
    `test_fraction` of the series, both rounded down. Origins are sampled with replacement and depend only on the
    seed, series and fold.
    """
    lookback = fraction_of_count_sql("n", train_fraction)
    n_test = f"({fraction_of_count_sql('n', test_fraction)} - 1)"
    n_origins = f"(n - 1 - {n_test} - {lookback})"
    points = _explode_folds(
        panel.where(f"{n_test} > 0 AND {lookback} > {gap} AND {n_origins} > 0"), n_folds
    )
    with_origin = points.withColumn(
        "origin",
        expr(lookback)
        + random_int(expr(f"greatest({n_origins}, 1)"), seed, SERIES, "fold"),
    )
    in_training = f"place >= origin - {lookback} AND place < origin - {gap}"
    return _assign_roles(
        with_origin, in_training, f"place >= origin AND place < origin + {n_test}"
    )


def fold_windows(folds: DataFrame) -> DataFrame:
    """Summarise each series and fold: train and test sizes, their time ranges, and the first test index as `origin`."""
    sizes = {f"n_{role}": f"count_if(role = '{role}')" for role in ("train", "test")}
    time_ranges = {
        f"{role}_{bound}": f"{agg_func}({TIME}) FILTER (WHERE role = '{role}')"
        for role in ("train", "test")
        for bound, agg_func in (("from", "min"), ("to", "max"))
    }
    return aggregate(
        folds,
        [SERIES, "fold", "n"],
        {**sizes, "origin": "min(place) FILTER (WHERE role = 'test')", **time_ranges},
    )


def find_unsplit_series(readings: DataFrame, folds: DataFrame) -> DataFrame:
    """Return the series that were too short to split, with their reading counts."""
    split_series = folds.where("fold = 0").select(SERIES).distinct()
    return aggregate(readings, [SERIES], {"n_readings": "count(*)"}).join(
        split_series, SERIES, "anti"
    )


def _explode_folds(panel: Panel, n_folds: int) -> DataFrame:
    if n_folds < 1:
        raise ValueError("there must be at least one fold")
    return (
        panel.rows()
        .selectExpr(
            "*", "t - 1 AS place", f"explode(sequence(0, {n_folds - 1})) AS fold"
        )
        .drop("t")
    )


def _assign_roles(points: DataFrame, in_training: str, in_test: str) -> DataFrame:
    role = f"CASE WHEN {in_test} THEN 'test' WHEN {in_training} THEN 'train' END"
    return derive(points, {"role": role}).where("role IS NOT NULL")
