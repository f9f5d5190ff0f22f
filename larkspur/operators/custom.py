"""Pandas UDF wrappers that run custom Python on Arrow batches when no built-in expression fits."""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import avg, pandas_udf, struct

from larkspur.functions.arithmetic import as_column
from larkspur.functions.quoting import named

Metric = Callable[[Column, Column], Column]


def apply_to_values(
    func: Callable[[object], object], column: Column | str, return_type: str
) -> Column:
    """Apply `func` element-wise, calling it once per distinct value in each batch. Nulls are preserved."""

    @pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map({value: func(value) for value in values.dropna().unique()})

    return apply(as_column(column))


def apply_to_rows(
    func: Callable[[pd.DataFrame], pd.Series], columns: Sequence[str], return_type: str
) -> Column:
    """Apply `func` to batches of `columns`. It receives a pandas DataFrame and must return one value per row."""

    @pandas_udf(return_type)
    def apply(batch: pd.DataFrame) -> pd.Series:
        return func(batch)

    return apply(struct(*map(named, columns)))


def mean_of(loss_func: Callable[[pd.Series, pd.Series], pd.Series]) -> Metric:
    """Build an error metric that averages `loss_func(actual, predicted)` over a group, ignoring NaN losses.

    Python computes the per-row losses and Spark averages them, so no group is ever collected onto a single worker.
    """

    @pandas_udf("double")
    def compute_losses(actual: pd.Series, predicted: pd.Series) -> pd.Series:
        return pd.Series(loss_func(actual, predicted))

    return lambda actual, predicted: avg(compute_losses(actual, predicted))
