"""Multiple time series in one table, partitioned so that no operator needs an entire long series in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, floor, lead, lit, posexplode

from larkspur.functions.quoting import sql_array, named, quote
from larkspur.functions.temporal import MICROS_PER_HOUR, truncate_to_hour, to_micros
from larkspur.operators.aggregation import aggregate
from larkspur.operators.filters import drop_nulls
from larkspur.operators.rowwise import derive
from larkspur.plans.groups import GroupsBySize, Step
from larkspur.plans.layout import cpu_bound_partition_count
from larkspur.plans.matrices import ragged_to_arrow, ragged_to_numpy
from larkspur.plans.ordering import Order
from larkspur.settings import GROUP_ROWS

SERIES = "series_id"
TIME = "ts"

_HOURS_SPANNED = f"bigint(max({TIME}) - min({TIME})) div 3600 + 1"


class SeriesChunk(NamedTuple):
    """Consecutive points from a series of length `n`, as a matrix with one column per variable.

    `start` is the zero-based series index of the first row. Points before index `owned` belong to the previous chunk
    and are included only as lookback context.
    """

    values: np.ndarray
    n: int
    start: int
    owned: int


@dataclass(frozen=True)
class Panel:
    """Time series points with `series_id`, `ts`, the `variables`, a one-based index `t` and the series length `n`.

    Short series are shuffled once and keep that partitioning for all later operations. Long series are split into
    chunks that overlap by the lookback and lookahead each operation needs.
    """

    groups: GroupsBySize
    variables: tuple[str, ...]

    @classmethod
    def from_readings(
        cls,
        readings: DataFrame,
        *variables: str,
        series: str = SERIES,
        time: str = TIME,
    ) -> Self:
        """Build a time-ordered panel, dropping nulls and deduplicating by series and time. Time gaps are ignored."""
        return cls._numbered(
            _deduplicate_readings(readings, series, time, variables, "count(*)"),
            variables,
        )

    @classmethod
    def hourly(
        cls, readings: DataFrame, variable: str, series: str = SERIES, time: str = TIME
    ) -> Self:
        """Resample each series to hourly means from its first to its last hour, forward-filling missing hours."""
        deduplicated = _deduplicate_readings(
            readings, series, time, [variable], f"greatest(count(*), {_HOURS_SPANNED})"
        )
        mean = avg(named(variable)).alias(variable)
        hourly_means = deduplicated.map(
            lambda df: df.groupBy(SERIES, truncate_to_hour(TIME).alias(TIME)).agg(mean)
        )
        # Reclassify by size, since a series with many readings may span only a few hours.
        return cls._numbered(
            hourly_means.resplit(_HOURS_SPANNED), (variable,)
        )._with_every_hour()

    @classmethod
    def _numbered(cls, points: GroupsBySize, variables: tuple[str, ...]) -> Self:
        numbered = points.with_running_totals([TIME], {"t": lit(1)})
        renamed = numbered.map(lambda df: df.withColumnRenamed("t_total", "n"))
        return cls(renamed.with_large_materialized(), variables)

    def _with_every_hour(self) -> Self:
        hours = self.map(
            lambda df: df.withColumn("_hour", floor(to_micros(TIME) / MICROS_PER_HOUR))
        )
        intervals = hours.with_frames(
            0, 1, lambda window: {"_next": lead("_hour").over(window)}
        )
        intervals = intervals.with_totals(
            {"_first": "min(_hour)", "_last": "max(_hour)"}
        )
        repeated = intervals.derive(
            {"_held": "coalesce(_next - _hour, 1)"}
        ).groups.repeated("_held")
        time_expr = f"timestampadd(HOUR, copy - 1, {TIME}) AS {TIME}"
        index_expr = "_hour - _first + copy AS t"
        points = repeated.map(
            lambda df: df.selectExpr(
                SERIES, time_expr, self.value, index_expr, "_last - _first + 1 AS n"
            )
        )
        return replace(self, groups=points.with_large_materialized())

    @property
    def value(self) -> str:
        """The quoted column name of the panel's only variable."""
        if len(self.variables) != 1:
            raise ValueError(
                f"this step takes a panel of one variable, not {len(self.variables)}"
            )
        return quote(self.variables[0])

    def rows(self) -> DataFrame:
        """Return all points as a single DataFrame."""
        return self.groups.rows()

    def map(self, transform: Step) -> Self:
        """Apply a row-wise transformation."""
        return replace(self, groups=self.groups.map(transform))

    def where(self, condition: str) -> Self:
        """Filter points by a condition, usually on per-series columns such as `n`."""
        return self.map(lambda df: df.where(condition))

    def derive(self, exprs: Mapping[str, str]) -> Self:
        """Add or replace columns using SQL expressions."""
        return self.map(lambda df: derive(df, exprs))

    def head(self, length: str) -> Self:
        """Truncate each series to its first `length` points. `length` may be a SQL expression that references `n`."""
        return self.where(f"t <= {length}").derive({"n": f"least(n, {length})"})

    def with_totals(
        self, aggregates: Mapping[str, Column | str], within: Sequence[str] = ()
    ) -> Self:
        """Add aggregates to each point, grouped by series and optionally by the `within` columns."""
        columns = {
            name: F.expr(expr) if isinstance(expr, str) else expr
            for name, expr in aggregates.items()
        }
        return replace(self, groups=self.groups.with_totals(columns, within))

    def with_running_totals(
        self, exprs: Mapping[str, str], order: Order = (TIME,)
    ) -> Self:
        """Add the cumulative sum of each expression within each series."""
        summed = self.groups.with_running_totals(
            order, {name: F.expr(expr) for name, expr in exprs.items()}
        )
        return replace(self, groups=summed).map(
            lambda df: df.drop(*(f"{name}_total" for name in exprs))
        )

    def with_frames(
        self,
        preceding: int,
        following: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> Self:
        """Add window columns whose frames extend at most `preceding` rows back and `following` rows ahead."""

        def apply_per_series(df: DataFrame) -> DataFrame:
            return df.withColumns(
                dict(build_columns(Window.partitionBy(SERIES).orderBy(TIME)))
            )

        def apply_per_chunk(df: DataFrame) -> DataFrame:
            chunk_size = GROUP_ROWS.of(df)
            window = Window.partitionBy(SERIES, "stretch").orderBy(TIME)
            windowed = _split_into_chunks(
                df, chunk_size, preceding, following
            ).withColumns(dict(build_columns(window)))
            return windowed.where(f"stretch = (t - 1) div {chunk_size}").drop("stretch")

        return replace(self, groups=self.groups.map(apply_per_series, apply_per_chunk))

    def centred(self) -> Self:
        """Subtract the per-series mean from each variable. Variables constant within a series become exactly 0."""
        aggregates, exprs = {}, {}
        for i, name in enumerate(self.variables):
            aggregates |= {
                f"_{agg_func}{i}": f"{agg_func}({quote(name)})"
                for agg_func in ("min", "max", "avg")
            }
            exprs[name] = f"IF(_min{i} = _max{i}, 0D, {quote(name)} - _avg{i})"
        return (
            self.with_totals(aggregates)
            .derive(exprs)
            .map(lambda df: df.drop(*aggregates))
        )

    def packed(
        self,
        context: int | str = 0,
        carry: Sequence[str] = (),
        length: int | None = None,
    ) -> GroupsBySize:
        """Pack each short series, or each chunk of a long one, into one row with `times` and `points` arrays.

        `points` holds the variables in row-major order, and `start` and `owned` are as in `SeriesChunk`. `carry` names
        pass-through columns, which must be constant within a series.
        """

        def pack(df: DataFrame, owned_expr: str) -> DataFrame:
            entries_expr = f"sort_array(collect_list(struct(t, {TIME}, {sql_array(self.variables)} AS point)))"
            packed = aggregate(
                df, [SERIES, "stretch", "n", *carry], {"entries": entries_expr}
            )
            array_exprs = (
                f"entries.{TIME} AS times",
                "flatten(entries.point) AS points",
            )
            return packed.selectExpr(
                "*", "entries[0].t - 1 AS start", f"{owned_expr} AS owned", *array_exprs
            ).drop("entries")

        def pack_chunks(df: DataFrame) -> DataFrame:
            chunk_size = length or GROUP_ROWS.of(df)
            chunked = _split_into_chunks(df, chunk_size, context, 0).repartition(
                cpu_bound_partition_count(df), SERIES, "stretch"
            )
            return pack(chunked, f"stretch * {chunk_size}")

        return self.groups.map(
            lambda df: pack(df.withColumn("stretch", F.expr("0L")), "0L"), pack_chunks
        )

    def reduce(
        self,
        sum_chunk: Callable[[SeriesChunk], np.ndarray],
        finalize: Callable[[np.ndarray, int], Sequence[Sequence[float]]],
        fields: Sequence[str],
        context: int | str = 0,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Compute a per-series statistic from partial sums.

        `sum_chunk` returns the sums over the points a chunk owns, with `context` preceding points available. Spark adds
        them up per series, and `finalize` converts the totals and `n` into rows of `fields`. NaN becomes null.
        """
        n_variables = len(self.variables)
        chunk_cols = ("points", "n", "start", "owned")

        def map_chunks(func: Callable[[SeriesChunk], Sequence]) -> Column:
            @arrow_udf("array<double>")
            def apply_udf(
                points: pa.Array, n: pa.Array, start: pa.Array, owned: pa.Array
            ) -> pa.Array:
                matrices = (
                    values.reshape(-1, n_variables)
                    for values in ragged_to_numpy(points)
                )
                chunks = map(
                    SeriesChunk,
                    matrices,
                    n.to_pylist(),
                    start.to_pylist(),
                    owned.to_pylist(),
                )
                return ragged_to_arrow(
                    [np.ravel(func(chunk)).astype(float) for chunk in chunks]
                )

            return apply_udf(*chunk_cols)

        @arrow_udf("array<double>")
        def finalize_udf(sums: pa.Array, n: pa.Array) -> pa.Array:
            results = map(finalize, ragged_to_numpy(sums), n.to_pylist())
            return ragged_to_arrow(
                [np.ravel(result).astype(float) for result in results]
            )

        keys = [SERIES, "n", *carry]

        def reduce_short_series(df: DataFrame) -> DataFrame:
            return df.select(
                *keys,
                map_chunks(lambda chunk: finalize(sum_chunk(chunk), chunk.n)).alias(
                    "result"
                ),
            )

        def reduce_long_series(df: DataFrame) -> DataFrame:
            partial_sums = df.select(*keys, posexplode(map_chunks(sum_chunk)))
            totals = aggregate(partial_sums, [*keys, "pos"], {"total": "sum(col)"})
            sums = aggregate(
                totals,
                keys,
                {"sums": "sort_array(collect_list(struct(pos, total))).total"},
            )
            return sums.select(*keys, finalize_udf("sums", "n").alias("result"))

        results = (
            self.packed(context, carry)
            .map(reduce_short_series, reduce_long_series)
            .rows()
        )
        exploded = results.selectExpr(
            "*", f"posexplode(array_repeat(0, int(size(result) div {len(fields)})))"
        )
        columns = (
            f"nanvl(result[pos * {len(fields)} + {i}], NULL) AS {name}"
            for i, name in enumerate(fields)
        )
        return exploded.selectExpr(*keys, *columns)


def _deduplicate_readings(
    readings: DataFrame,
    series: str,
    time: str,
    variables: Sequence[str],
    size_expr: str,
) -> GroupsBySize:
    value_cols = (named(name).cast("double").alias(name) for name in variables)
    non_null_df = drop_nulls(readings, [series, time, *variables]).select(
        named(series).alias(SERIES),
        named(time).cast("timestamp_ntz").alias(TIME),
        *value_cols,
    )
    return (
        GroupsBySize.split(non_null_df, [SERIES], size_expr)
        .gathered()
        .map(lambda df: df.dropDuplicates([SERIES, TIME]))
    )


def _split_into_chunks(
    df: DataFrame, length: int, preceding: int | str, following: int
) -> DataFrame:
    """Emit each point once for its own chunk and once per overlapping chunk, with the chunk index in `stretch`."""
    first_chunk = f"greatest(t - 1 - {following}, 0) div {length}"
    last_chunk = f"least(t - 1 + {preceding}, n - 1) div {length}"
    return df.withColumn(
        "stretch", F.expr(f"explode(sequence({first_chunk}, {last_chunk}))")
    )
