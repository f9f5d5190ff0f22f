"""Feature scalers that can be fitted once, saved, applied to any DataFrame and inverted."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode

from larkspur.functions.quoting import literal, quote
from larkspur.operators.aggregation import aggregate
from larkspur.operators.reshape import unpivot
from larkspur.operators.rowwise import derive
from larkspur.plans.bounded import inline_table, collect_aggregates
from larkspur.plans.quantiles import order_statistics
from larkspur.plans.workspace import materialize
from larkspur.sources.tables import read_table, write_table

EXPONENT_LIMIT = 5.0

# Each grid search pass splits the exponent range into this many intervals, then narrows to the two around the best.
_GRID_STEPS = 20
_GRID_PASSES = 4


@dataclass(frozen=True)
class ColumnScale:
    """Parameters for (value - centre) / spread, applied after a Yeo-Johnson transform if `exponent` is set.

    A column fitted without any non-null values has no centre and scales to null.
    """

    centre: float | None
    spread: float
    exponent: float | None = None

    def scaled(self, expr: str) -> str:
        """Build SQL that scales the SQL expression `expr`."""
        if self.exponent is not None:
            expr = _yeo_johnson_sql(_signed_log_sql(expr), literal(self.exponent))
        return f"((double({expr}) - {literal(self.centre)}) / {literal(self.spread)})"

    def restored(self, expr: str) -> str:
        """Build SQL that converts a scaled expression back to its original units."""
        expr = f"({expr} * {literal(self.spread)} + {literal(self.centre)})"
        if self.exponent is None:
            return expr
        power = _branch_exponent_sql(expr, literal(self.exponent))
        log_expr = (
            f"IF({power} = 0, {expr}, try_divide(log1p({power} * {expr}), {power}))"
        )
        return f"(signum({log_expr}) * expm1(abs({log_expr})))"


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler holding the scaling parameters of each column."""

    scales: Mapping[str, ColumnScale]

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return derive(
            rows,
            {name: scale.scaled(quote(name)) for name, scale in self.scales.items()},
        )

    def inverse(self, rows: DataFrame) -> DataFrame:
        """Convert scaled columns back to their original units."""
        return derive(
            rows,
            {name: scale.restored(quote(name)) for name, scale in self.scales.items()},
        )

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a DataFrame with one row per column."""
        records = [(name, *astuple(scale)) for name, scale in self.scales.items()]
        return inline_table(
            spark,
            records,
            "column_name string, centre double, spread double, exponent double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a new version of the table at `path`."""
        write_table(self.parameters(spark).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest scaler saved at `path`."""
        return cls(
            {
                name: ColumnScale(*params)
                for name, *params in read_table(spark, path).collect()
            }
        )


def fit_standard(rows: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler using the mean and population standard deviation. All scalers treat a spread of 0 as 1."""
    # Floating-point error can shift the mean of a constant column, so detect that case with min = max.
    centre_template = "IF(min({0}) = max({0}), min({0}), avg({0}))"
    return _fit_by_aggregates(
        rows, columns, centre_template, "IF(min({0}) = max({0}), 0D, stddev_pop({0}))"
    )


def fit_minmax(rows: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler that maps the observed range to [0, 1]. Out-of-range values are not clipped."""
    return _fit_by_aggregates(rows, columns, "min({0})", "max({0}) - min({0})")


def fit_robust(rows: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit a scaler using the exact median and interquartile range, which are robust to outliers."""
    scales = dict.fromkeys(columns, ColumnScale(None, 1.0))
    for row in order_statistics(unpivot(rows, [], columns), ["column_name"]).collect():
        scales[row.column_name] = ColumnScale(row.median, row.q3 - row.q1 or 1.0)
    return Scaler(scales)


def fit_power(rows: DataFrame, columns: Sequence[str]) -> Scaler:
    """Fit the Yeo-Johnson (2000) transform that brings each column closest to normal, followed by standardisation."""
    exponents = _fit_mle_exponents(rows, columns)
    power_scaler = Scaler(
        {name: ColumnScale(0.0, 1.0, exponent) for name, exponent in exponents.items()}
    )
    scales = fit_standard(power_scaler.transform(rows), columns).scales
    return Scaler(
        {
            name: ColumnScale(scale.centre, scale.spread, exponents[name])
            for name, scale in scales.items()
        }
    )


SCALERS = {
    "standard": fit_standard,
    "minmax": fit_minmax,
    "robust": fit_robust,
    "power": fit_power,
}


def _fit_by_aggregates(
    rows: DataFrame, columns: Sequence[str], centre_sql: str, spread_sql: str
) -> Scaler:
    stats = collect_aggregates(
        rows,
        [
            f"array({centre_sql}, {spread_sql})".format(f"double({quote(name)})")
            for name in columns
        ],
    )
    return Scaler(
        {
            name: ColumnScale(centre, spread or 1.0)
            for name, (centre, spread) in zip(columns, stats)
        }
    )


def _signed_log_sql(expr: str) -> str:
    return f"(signum({expr}) * log1p(abs(double({expr}))))"


def _branch_exponent_sql(signed_expr: str, exponent: str) -> str:
    return f"IF({signed_expr} >= 0, {exponent}, {exponent} - 2)"


def _box_cox_from_log_sql(log_expr: str, power: str) -> str:
    """Build SQL for (e^(power * log_expr) - 1) / power, using its limit `log_expr` when the power is 0."""
    return f"coalesce(try_divide(expm1({power} * {log_expr}), {power}), {log_expr})"


def _yeo_johnson_sql(signed_log: str, exponent: str) -> str:
    return _box_cox_from_log_sql(signed_log, _branch_exponent_sql(signed_log, exponent))


def _fit_mle_exponents(rows: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Grid-search all exponents at once over distinct values. The log-likelihood is concave, so narrowing is safe."""
    counts_df = aggregate(
        unpivot(rows, [], columns), ["column_name", "value"], {"weight": "count(*)"}
    )
    log_df = materialize(
        counts_df.selectExpr(
            "column_name", "weight", f"{_signed_log_sql('value')} AS log"
        )
    )
    stats_df = aggregate(
        log_df,
        ["column_name"],
        {"middle": "sum(weight * log) / sum(weight)", "values": "count(*)"},
    )
    log_means = {
        row.column_name: row.middle for row in stats_df.where("values > 1").collect()
    }

    # Compute deviations from the transformed log mean in a form that is numerically stable for extreme exponents.
    power = _branch_exponent_sql("log", "exponent")
    same_sign_sql = (
        f"exp({power} * middle) * {_box_cox_from_log_sql('(log - middle)', power)}"
    )
    opposite_sign_sql = f"{_yeo_johnson_sql('log', 'exponent')} - {_yeo_johnson_sql('middle', 'exponent')}"
    deviation = F.expr(
        f"IF((log >= 0) = (middle >= 0), {same_sign_sql}, {opposite_sign_sql})"
    )
    variance = "sum(weight * deviation * deviation) / sum(weight) - pow(sum(weight * deviation) / sum(weight), 2)"
    log_likelihood = f"nanvl((exponent - 1) * max(middle) - ln({variance}) / 2, NULL)"

    best, search_radius = dict.fromkeys(log_means, 0.0), EXPONENT_LIMIT
    for _ in range(_GRID_PASSES):
        offsets = [
            search_radius * (2 * step / _GRID_STEPS - 1)
            for step in range(_GRID_STEPS + 1)
        ]
        grid = [
            (name, log_mean, [best[name] + offset for offset in offsets])
            for name, log_mean in log_means.items()
        ]
        grid_df = inline_table(
            rows.sparkSession,
            grid,
            "column_name string, middle double, exponents array<double>",
        )
        trials_df = log_df.join(broadcast(grid_df), "column_name").withColumn(
            "exponent", explode("exponents")
        )
        trials_df = trials_df.where(f"abs(exponent) <= {EXPONENT_LIMIT}").withColumn(
            "deviation", deviation
        )
        scores = (
            aggregate(
                trials_df, ["column_name", "exponent"], {"likelihood": log_likelihood}
            )
            .dropna()
            .collect()
        )
        best |= {
            row.column_name: row.exponent
            for row in sorted(scores, key=lambda row: row.likelihood)
        }
        search_radius *= 2 / _GRID_STEPS
    return {name: round(best.get(name, 1.0), 6) for name in columns}
