"""Per-group operations on DataFrames with high-cardinality, skewed grouping keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.functions.quoting import quote
from larkspur.plans.layout import cpu_bound_partition_count, repeat_rows
from larkspur.plans.lookup import (
    SkewProfile,
    join_lookup,
    join_null_safe,
    profile_key_skew,
)
from larkspur.plans.ordering import Order, running_totals, window_totals
from larkspur.plans.workspace import materialize
from larkspur.settings import HEAVY_KEYS

Step = Callable[[DataFrame], DataFrame]

_MIN_ROWS_PER_TASK = 2048


@dataclass(frozen=True)
class GroupsBySize:
    """A DataFrame split by group size.

    Groups in `small` have at most `GROUP_ROWS` rows and use regular window functions, which share one shuffle.
    Groups in `large` use plans that distribute each group across many tasks. A part with no groups is None.
    """

    keys: tuple[str, ...]
    small: DataFrame | None
    large: DataFrame | None
    small_size: int

    @classmethod
    def split(
        cls, df: DataFrame, keys: Sequence[str], size_expr: str = "count(*)"
    ) -> Self:
        """Split `df` by group size, computed by `size_expr` with map-side partial aggregation."""
        if not keys:
            raise ValueError("groups need at least one key column")
        return cls.by_census(df, keys, profile_key_skew(df, keys, size_expr))

    @classmethod
    def by_census(
        cls, df: DataFrame, keys: Sequence[str], skew_profile: SkewProfile
    ) -> Self:
        """Split `df` using an existing skew profile, which may cover several DataFrames combined."""
        hot_keys_df, n_hot_keys, small_size = skew_profile
        if not n_hot_keys:
            return cls(tuple(keys), df, None, small_size)
        if n_hot_keys > HEAVY_KEYS.of(df):
            return cls(tuple(keys), None, df, 0)
        return cls(
            tuple(keys),
            *(join_null_safe(df, hot_keys_df, keys, how) for how in ("anti", "semi")),
            small_size,
        )

    def map(self, transform: Step, large_transform: Step | None = None) -> Self:
        """Apply `transform` to both parts. If given, `large_transform` overrides it for the large groups."""
        return replace(
            self,
            small=None if self.small is None else transform(self.small),
            large=(
                None
                if self.large is None
                else (large_transform or transform)(self.large)
            ),
        )

    def resplit(self, size_expr: str) -> Self:
        """Reclassify the large groups after a transformation that may have reduced their size."""
        if self.large is None:
            return self
        groups = self.split(materialize(self.large), self.keys, size_expr)
        groups = replace(
            groups, small_size=self.small_size + groups.small_size
        ).gathered()
        small_dfs = [df for df in (self.small, groups.small) if df is not None]
        return replace(
            groups,
            small=reduce(DataFrame.unionByName, small_dfs) if small_dfs else None,
        )

    def with_large_materialized(self) -> Self:
        """Materialize the large groups, which downstream steps read more than once."""
        return self.map(lambda df: df, materialize)

    def gathered(self) -> Self:
        """Repartition the small groups by key, so later steps on these keys or a superset need no shuffle."""
        if self.small is None:
            return self
        n_partitions = min(
            cpu_bound_partition_count(self.small),
            1 + self.small_size // _MIN_ROWS_PER_TASK,
        )
        return replace(
            self, small=self.small.repartition(n_partitions, *map(quote, self.keys))
        )

    def with_totals(
        self, aggregates: Mapping[str, Column], within: Sequence[str] = ()
    ) -> Self:
        """Add aggregates over the group keys plus `within` to every row. Each must be a single aggregate function."""
        names = [*self.keys, *within]
        keys = [quote(name) for name in names]

        def aggregate_over_window(df: DataFrame) -> DataFrame:
            return df.withColumns(
                {
                    name: expr.over(Window.partitionBy(*keys))
                    for name, expr in aggregates.items()
                }
            )

        def aggregate_and_join(df: DataFrame) -> DataFrame:
            aggregated_df = df.groupBy(*keys).agg(
                *(expr.alias(name) for name, expr in aggregates.items())
            )
            return join_lookup(df, aggregated_df, names)

        return self.map(aggregate_over_window, aggregate_and_join)

    def with_running_totals(
        self, order: Order, value_exprs: Mapping[str, Column]
    ) -> Self:
        """Add per-group cumulative sums, with the same output columns as `running_totals`."""
        return self.map(
            lambda df: window_totals(df, self.keys, order, value_exprs),
            lambda df: running_totals(df, self.keys, order, value_exprs),
        )

    def repeated(self, count_column: str) -> Self:
        """Repeat each row `count_column` times, numbered in `copy`. Small groups must remain small after expansion."""
        copy_index = F.expr(f"explode(sequence(1L, {quote(count_column)}))")
        return self.map(
            lambda df: df.where(f"{quote(count_column)} > 0").withColumn(
                "copy", copy_index
            ),
            lambda df: repeat_rows(df, count_column),
        )

    def summarize(self, agg_func: Step) -> DataFrame:
        """Run a wide aggregation whose partial aggregates would be larger than the input rows.

        Small groups are shuffled as raw rows and aggregated afterwards. Large groups use the usual map-side
        partial aggregation, since they benefit from it the most.
        """
        return self.gathered().map(agg_func).rows()

    def rows(self) -> DataFrame:
        """Union the small and large groups into one DataFrame."""
        if self.small is None or self.large is None:
            return self.large if self.small is None else self.small
        return self.small.unionByName(self.large)
