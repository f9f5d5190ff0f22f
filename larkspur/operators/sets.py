"""Union and set difference of DataFrames. Columns are matched by name."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from larkspur.functions.quoting import quote


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_tagged(dfs: Mapping[object, DataFrame], tag_column: str) -> DataFrame:
    """Apply `union_all`, prepending a `tag_column` that identifies each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def union_distinct(dfs: Iterable[DataFrame]) -> DataFrame:
    """Apply `union_all` and remove duplicate rows."""
    return union_all(dfs).distinct()


def except_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the distinct rows of `df` that are not in `other_df`. Both sides are deduplicated first."""
    return df.distinct().subtract(other_df.select(*map(quote, df.columns)).distinct())
