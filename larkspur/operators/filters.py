"""Row filters. All conditions except regex matches support predicate pushdown."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from larkspur.functions.quoting import named, quote
from larkspur.operators.columns import columns_of_type, require_columns
from larkspur.operators.compaction import column_ranges
from larkspur.operators.rowwise import null_count
from larkspur.plans.bounded import inline_table, collect_aggregates


@dataclass(frozen=True)
class OneOf:
    """Matches any of the listed values."""

    values: Sequence[object]

    def test(self, column: Column) -> Column:
        return column.isin(list(self.values))


@dataclass(frozen=True)
class NoneOf:
    """Matches anything except the listed values. Unlike SQL's `NOT IN`, nulls are kept."""

    values: Sequence[object]

    def test(self, column: Column) -> Column:
        return column.isNull() | ~column.isin(list(self.values))


@dataclass(frozen=True)
class Between:
    """Matches numbers, dates or keys between `low` and `high`, inclusive."""

    low: object
    high: object
    keep_nulls: bool = False

    def test(self, column: Column) -> Column:
        in_range = column.between(self.low, self.high)
        return column.isNull() | in_range if self.keep_nulls else in_range


@dataclass(frozen=True)
class Matches:
    """Matches strings that contain a match for the case-sensitive regular expression."""

    pattern: str

    def test(self, column: Column) -> Column:
        return column.rlike(self.pattern)


Condition = OneOf | NoneOf | Between | Matches


def filter_by_spec(df: DataFrame, spec: Mapping[str, Condition]) -> DataFrame:
    """Keep rows that satisfy every column condition in `spec`."""
    require_columns(df, spec)
    return df.where(
        reduce(
            and_,
            (condition.test(named(name)) for name, condition in spec.items()),
            lit(True),
        )
    )


def range_filter(
    df: DataFrame, columns: Iterable[str], low: float, high: float, keep_nulls: bool
) -> DataFrame:
    """Keep rows where all of `columns` are between `low` and `high`, inclusive."""
    return filter_by_spec(df, dict.fromkeys(columns, Between(low, high, keep_nulls)))


def rows_with_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with a null in any of `columns` (all columns by default)."""
    return df.where(null_count(columns or df.columns) > 0)


def drop_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of `columns` (all columns by default)."""
    return df.where(
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in columns or df.columns)
    )


def filter_choices(df: DataFrame, cardinality_threshold: int = 10) -> DataFrame:
    """Return the available filter options for each column.

    `kind` is 'values' (with `choices`) for columns with fewer than `cardinality_threshold` distinct values, 'range'
    (with `low` and `high`) for other numeric and temporal columns, and 'pattern' otherwise.
    """
    if cardinality_threshold > 32:
        raise ValueError("value lists are for columns with a handful of values")
    low_cardinality = [
        name
        for name, stats in column_ranges(df).items()
        if stats.min_distinct < cardinality_threshold
    ]
    range_columns = columns_of_type(df, "number", "time")
    choice_exprs = [
        f"CAST(array_sort(collect_set({quote(name)})) AS array<string>)"
        for name in low_cardinality
    ]
    bound_exprs = [
        f"array(string(min({quote(name)})), string(max({quote(name)})))"
        for name in range_columns
    ]
    _, *results = collect_aggregates(df, ["count(*)", *choice_exprs, *bound_exprs])
    choices = dict(zip(low_cardinality, results))
    bounds = dict(zip(range_columns, results[len(low_cardinality) :]))

    def build_option_row(name: str) -> tuple:
        if name in choices and len(choices[name]) < cardinality_threshold:
            return name, "values", choices[name], None, None
        return (
            (name, "range", None, *bounds[name])
            if name in bounds
            else (name, "pattern", None, None, None)
        )

    schema = "column_name string, kind string, choices array<string>, low string, high string"
    return inline_table(df.sparkSession, map(build_option_row, df.columns), schema)
