"""Size-bounded transfer of small results, such as model parameters, between Spark and the Python driver."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larkspur.errors import TooManyValuesError


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows. Above `limit`, raise an error mentioning `description` rather than truncating."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyValuesError(f"too many {description}: the limit is {limit}")
    return rows


def collect_aggregates(df: DataFrame, expressions: Sequence[str]) -> Row:
    """Evaluate global SQL aggregate expressions in a single pass and collect the result."""
    return df.selectExpr(
        *(f"{expr} AS c{i}" for i, expr in enumerate(expressions))
    ).collect()[0]


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. It is embedded in the plan, so it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    )
