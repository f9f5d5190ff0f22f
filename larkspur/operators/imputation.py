"""Univariate imputation for numeric columns. See `larkspur.learning.knn` for nearest-neighbor imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from larkspur.functions.quoting import literal, quote
from larkspur.operators.reshape import unpivot
from larkspur.operators.rowwise import derive
from larkspur.plans.bounded import collect_aggregates
from larkspur.plans.quantiles import order_statistics

STRATEGIES = ("mean", "median", "most_frequent", "constant")

FillValues = Mapping[str, float | None]


def fit_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    strategies: Sequence[str] = STRATEGIES,
    constant: float = 0.0,
) -> dict[str, FillValues]:
    """Compute each column's fill value for each strategy. Fitted values are None if a column has no non-null values.

    The median is exact. Ties for the most frequent value go to the smallest value.
    """
    unknown = set(strategies) - set(STRATEGIES)
    if unknown:
        raise ValueError(f"unknown strategies: {', '.join(sorted(unknown))}")
    fill_values = {"constant": dict.fromkeys(columns, constant)}
    if "mean" in strategies:
        fill_values["mean"] = dict(
            zip(
                columns,
                collect_aggregates(df, [f"avg(double({quote(c)}))" for c in columns]),
            )
        )
    if "median" in strategies or "most_frequent" in strategies:
        stats = order_statistics(unpivot(df, [], columns), ["column_name"]).collect()
        fill_values["median"] = dict.fromkeys(columns) | {
            row.column_name: row.median for row in stats
        }
        fill_values["most_frequent"] = dict.fromkeys(columns) | {
            row.column_name: row.modal_value for row in stats
        }
    return {strategy: fill_values[strategy] for strategy in strategies}


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls with the fitted fill values. Imputed columns are cast to double."""
    return derive(
        df,
        {
            name: f"coalesce(double({quote(name)}), {literal(fill)})"
            for name, fill in fill_values.items()
        },
    )


def simple_impute(
    df: DataFrame, columns: Sequence[str], strategy: str = "mean", constant: float = 0.0
) -> DataFrame:
    """Fit and apply a single imputation strategy."""
    return fill_missing(
        df, fit_fill_values(df, columns, [strategy], constant)[strategy]
    )
